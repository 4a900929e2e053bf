SELECT DISTINCT user_id, event_ts, page_url, action, duration_ms
FROM stream_events
WHERE event_ts IS NOT NULL
