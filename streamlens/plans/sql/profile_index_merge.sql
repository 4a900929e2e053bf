WITH stored AS (
  SELECT gender, email, nationality, phone, first_name, last_name, timezone_desc, city, country
  FROM profile_documents WHERE index_name = 'profiles'
), incoming AS (
  SELECT gender, email, nationality, phone, first_name, last_name, timezone_desc, city, country
  FROM current_documents
)
SELECT *, 'untouched' AS outcome FROM stored WHERE email NOT IN (SELECT email FROM incoming)
UNION ALL
SELECT *, 'unchanged' FROM (FROM incoming INTERSECT FROM stored)
UNION ALL
SELECT *, CASE WHEN email IN (SELECT email FROM stored) THEN 'updated' ELSE 'inserted' END
FROM (FROM incoming EXCEPT FROM stored)
