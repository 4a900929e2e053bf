WITH numbered AS (
  SELECT *, row_number() OVER (ORDER BY finished_at, response_id, record_no) AS seq
  FROM parsed_profiles
  WHERE response_id IS NOT NULL AND email <> ''
)
SELECT (row_number() OVER (ORDER BY seq DESC))::INT AS recency,
       gender, email, nationality, phone, first_name, last_name, timezone_desc, city, country,
       count(*) OVER () AS doc_count
FROM (SELECT * FROM numbered QUALIFY seq = max(seq) OVER (PARTITION BY email))
QUALIFY recency <= 20
