WITH visits AS (
  SELECT first(page_path ORDER BY event_ts, event_id) AS landing_path, count(*) AS view_count,
         (epoch_us(max(event_ts)) - epoch_us(min(event_ts))) / 1e6 AS length_s
  FROM (SELECT *, count(*) FILTER (from_path IS NULL)
                    OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS visit_no
        FROM ordered_views)
  GROUP BY user_id, visit_no
)
SELECT landing_path, count(*) AS visits, count(*) FILTER (view_count = 1) AS bounces,
       bounces / count(*) AS bounce_rate, avg(view_count) AS mean_views,
       avg(length_s) AS mean_seconds
FROM visits
GROUP BY 1
