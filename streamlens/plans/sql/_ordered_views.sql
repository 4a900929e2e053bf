-- Each view once, with the path of the user's view before it if that was in the same visit.
SELECT *, CASE WHEN event_ts <= lag(event_ts) OVER trail + INTERVAL 30 MINUTE
               THEN lag(page_path) OVER trail END AS from_path
FROM (SELECT DISTINCT * FROM archived_events
      WHERE action = 'view' AND user_id IS NOT NULL AND event_ts IS NOT NULL
        AND page_url IS NOT NULL)
WINDOW trail AS (PARTITION BY user_id ORDER BY event_ts, event_id)
