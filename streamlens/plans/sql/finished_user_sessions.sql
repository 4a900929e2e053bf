WITH known AS (
  SELECT * FROM timely_events WHERE user_id IS NOT NULL
), marked AS (
  SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts)
                       + INTERVAL 30 MINUTE AS opens
  FROM known
)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS event_count, count(*) FILTER (action = 'click') AS click_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_ts) AS run
      FROM marked)
GROUP BY user_id, run
HAVING max(event_ts) + INTERVAL 30 MINUTE
       <= (SELECT date_trunc('millisecond', max(event_ts)) FROM known) - INTERVAL 7201 SECOND
