WITH grid AS (
  SELECT s.processed_at, u.user_id, coalesce(t.total, 0) AS total,
         lag(coalesce(t.total, 0)) OVER (PARTITION BY u.user_id ORDER BY s.processed_at) AS earlier
  FROM (SELECT DISTINCT processed_at FROM snapshot_totals) s
  JOIN (SELECT DISTINCT user_id FROM snapshot_totals) u ON true
  LEFT JOIN snapshot_totals t
    ON t.processed_at = s.processed_at AND t.user_id IS NOT DISTINCT FROM u.user_id
), flagged AS (
  SELECT *, coalesce(bool_or(total < earlier) OVER (PARTITION BY processed_at), false) AS is_reset
  FROM grid
), gains AS (
  SELECT *, CASE WHEN is_reset THEN total ELSE total - coalesce(earlier, 0) END AS new_clicks
  FROM flagged
)
SELECT processed_at, user_id, new_clicks,
       (sum(new_clicks) OVER (PARTITION BY user_id ORDER BY processed_at))::BIGINT
         AS lifetime_clicks,
       is_reset
FROM gains
WHERE new_clicks > 0
