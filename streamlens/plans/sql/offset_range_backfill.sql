SELECT DISTINCT replay_id, partition_id, msg_offset,
                user_id, event_ts, page_url, action, duration_ms
FROM replay_requests
JOIN stream_events USING (partition_id)
WHERE (start_offset IS NULL OR msg_offset >= start_offset)
  AND (end_offset IS NULL OR msg_offset < end_offset)
