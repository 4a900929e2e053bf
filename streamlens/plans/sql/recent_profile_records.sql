SELECT (row_number() OVER (ORDER BY seq DESC))::INT AS recency, broker_ts,
       gender, email, nationality, phone, first_name, last_name, timezone_desc, city, country
FROM addressed_records
QUALIFY recency <= 20
