SELECT DISTINCT partition_id, msg_offset,
       CASE WHEN value_bytes = 0 THEN 'empty'
            WHEN doc IS NULL THEN 'unreadable'
            WHEN user_id IS NULL AND json_type(doc, 'user_id') <> 'NULL' THEN 'bad_user_id'
            WHEN event_ts IS NULL AND json_type(doc, 'timestamp') <> 'NULL' THEN 'bad_timestamp'
            WHEN duration_ms IS NULL AND json_type(doc, 'duration_ms') <> 'NULL' THEN 'bad_duration'
            WHEN user_id IS NULL THEN 'no_user_id'
            WHEN event_ts IS NULL THEN 'no_timestamp'
            WHEN action IS NULL THEN 'no_action' END AS reason,
       action IS NOT DISTINCT FROM 'click' AS counted
FROM stream_events
WHERE reason IS NOT NULL
