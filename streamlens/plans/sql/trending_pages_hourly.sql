WITH hourly AS (
  SELECT date_trunc('hour', event_ts) AS hour_start, page_path, count(*) AS view_count
  FROM stream_events
  WHERE action = 'view' AND event_ts IS NOT NULL AND page_url IS NOT NULL
  GROUP BY 1, 2
)
SELECT h.hour_start,
       (row_number() OVER (PARTITION BY h.hour_start ORDER BY h.view_count DESC, h.page_path))::INT
         AS place,
       h.page_path, h.view_count, coalesce(p.view_count, 0) AS previous_views
FROM hourly h
LEFT JOIN hourly p ON p.page_path = h.page_path AND p.hour_start = h.hour_start - INTERVAL 1 HOUR
QUALIFY place <= 5
