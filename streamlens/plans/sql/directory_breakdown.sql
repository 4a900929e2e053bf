SELECT (3 - bit_count(grouping(country, gender, age_band)))::INT AS depth,
       country, gender, age_band, count(*) AS doc_count
FROM (SELECT country, gender,
             CASE WHEN regexp_full_match(record ->> '$.dob.age', '[0-9]{1,3}')
                  THEN (record ->> '$.dob.age')::INT // 10 * 10 END AS age_band
      FROM current_documents)
GROUP BY ROLLUP (country, gender, age_band)
HAVING count(*) > 0
