SELECT index_name, count(*) AS doc_count, count(DISTINCT email) AS distinct_emails,
       max(indexed_at) AS last_indexed_at
FROM index_generations
GROUP BY ROLLUP (index_name)
