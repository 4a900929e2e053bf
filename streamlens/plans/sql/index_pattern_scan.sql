SELECT index_name, gender, email, nationality, phone, first_name, last_name, timezone_desc, city,
       country, indexed_at
FROM index_generations
