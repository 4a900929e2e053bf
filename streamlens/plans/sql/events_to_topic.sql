SELECT DISTINCT event_id, try_cast(user_id AS INTEGER) AS user_id,
       event_ts, page_url, action, duration_ms
FROM archived_events
