WITH newest AS (
  SELECT nullif(lower(trim(email, ' ')), '') AS address, country, gender
  FROM addressed_records
  QUALIFY seq = max(seq) OVER (PARTITION BY address)
)
SELECT country, gender, count(*) AS total_clicks, count(DISTINCT user_id) AS user_count
FROM stream_clicks
LEFT JOIN user_accounts USING (user_id)
LEFT JOIN newest ON address = lower(trim(email, ' '))
GROUP BY 1, 2
