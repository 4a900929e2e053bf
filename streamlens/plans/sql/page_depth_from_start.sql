WITH RECURSIVE links AS (
  SELECT DISTINCT from_path, page_path FROM ordered_views
), reached (page_path, depth, via_path) USING KEY (page_path) AS (
  SELECT '/start', 0, NULL::VARCHAR
  UNION ALL
  SELECT l.page_path, min(r.depth) + 1, min(l.from_path)
  FROM reached r JOIN links l ON l.from_path = r.page_path
  WHERE l.page_path NOT IN (SELECT page_path FROM recurring.reached)
  GROUP BY 1
)
SELECT page_path, depth, via_path
FROM (SELECT DISTINCT page_path FROM links)
LEFT JOIN reached USING (page_path)
