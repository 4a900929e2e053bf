WITH RECURSIVE holdings AS (
  SELECT DISTINCT email, unnest(['phone ' || nullif(phone, ''),
                                 'login ' || nullif(record ->> '$.login.uuid', '')]) AS held
  FROM addressed_records
), links AS (
  SELECT DISTINCT a.email, b.email AS other FROM holdings a JOIN holdings b USING (held)
), connected (email, origin) AS (
  SELECT email, email FROM holdings
  UNION
  SELECT other, origin FROM connected JOIN links USING (email) WHERE origin < other
)
SELECT email, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM connected
GROUP BY 1
