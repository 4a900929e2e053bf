SELECT coalesce(event_ts, broker_ts)::DATE AS event_date, partition_id, msg_offset, broker_ts,
       user_id, event_ts, page_url, action, duration_ms
FROM stream_events
WHERE user_id IS NOT NULL OR event_ts IS NOT NULL OR page_url IS NOT NULL
   OR action IS NOT NULL OR duration_ms IS NOT NULL
