SELECT hour_start, count(*) AS records,
       count(*) FILTER (is_first) AS new_documents, count(*) FILTER (NOT is_first) AS overwrites,
       (sum(count(*) FILTER (is_first)) OVER (ORDER BY hour_start))::BIGINT AS doc_count
FROM (SELECT date_trunc('hour', broker_ts) AS hour_start,
             seq = min(seq) OVER (PARTITION BY email) AS is_first
      FROM addressed_records)
GROUP BY 1
