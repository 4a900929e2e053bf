WITH states AS (
  SELECT *, [gender, nationality, phone, first_name, last_name, timezone_desc, city, country]
              AS state
  FROM addressed_records
  QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY email ORDER BY seq)
)
SELECT gender, email, nationality, phone, first_name, last_name, timezone_desc, city, country,
       row_number() OVER versions AS version_no,
       broker_ts AS valid_from, lead(broker_ts) OVER versions AS valid_to
FROM states
WINDOW versions AS (PARTITION BY email ORDER BY seq)
