SELECT partition_id, msg_offset, user_id, event_ts, page_url, action, duration_ms, broker_ts
FROM stream_events
