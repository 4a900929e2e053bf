SELECT gender, email, nationality, phone, first_name, last_name, timezone_desc, city, country,
       indexed_at, index_name AS source_index, count(*) OVER (PARTITION BY email) AS copies
FROM index_generations
QUALIFY row_number() OVER (PARTITION BY email ORDER BY indexed_at DESC, index_name) = 1
