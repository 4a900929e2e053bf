SELECT DISTINCT 'click' AS feed, partition_id, msg_offset, 0 AS record_no,
                user_id, event_ts, page_url, action, duration_ms
FROM stream_events
WHERE user_id IS NOT NULL OR event_ts IS NOT NULL OR page_url IS NOT NULL OR action IS NOT NULL
   OR duration_ms IS NOT NULL
UNION ALL BY NAME
SELECT DISTINCT 'profile' AS feed, partition_id, msg_offset, record_no,
       gender, email, nationality, phone, first_name, last_name, timezone_desc, city, country
FROM topic_records
