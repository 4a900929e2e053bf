SELECT partition_id, msg_offset, user_id, page_path, event_ts AS view_ts
FROM timely_events v
WHERE action = 'view' AND user_id IS NOT NULL AND starts_with(page_path, '/item/')
  AND NOT EXISTS (
    SELECT 1 FROM timely_events c
    WHERE c.action = 'click' AND c.user_id = v.user_id AND c.page_path = v.page_path
      AND c.event_ts BETWEEN v.event_ts AND v.event_ts + INTERVAL 10 MINUTE)
