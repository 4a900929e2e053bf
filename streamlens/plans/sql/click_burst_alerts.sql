WITH busy AS (
  SELECT user_id, date_trunc('minute', event_ts) AS began, count(*) AS clicks
  FROM stream_clicks
  WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
  GROUP BY 1, 2
  HAVING count(*) >= 10
), runs AS (
  SELECT *, epoch(began) - 60 * row_number() OVER (PARTITION BY user_id ORDER BY began) AS run
  FROM busy
)
SELECT user_id, min(began) AS alert_start, max(began) + INTERVAL 1 MINUTE AS alert_end,
       sum(clicks)::BIGINT AS click_count, max(clicks) AS peak_clicks
FROM runs
GROUP BY user_id, run
