WITH marked AS (
  SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts)
                       + INTERVAL 30 MINUTE AS opens
  FROM archived_events
  WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT user_id, min(event_ts) AS visit_start,
       max(event_ts) FILTER (action = 'click' AND page_path = '/basket/add') AS last_add,
       max(event_ts) AS last_seen
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_ts) AS visit
      FROM marked)
GROUP BY user_id, visit
HAVING last_add > coalesce(max(event_ts) FILTER (action = 'view' AND page_path = '/checkout'),
                           TIMESTAMP '-infinity')
