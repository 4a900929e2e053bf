SELECT user_id, page_path, v.event_ts AS view_ts, c.event_ts AS click_ts
FROM timely_events v
JOIN timely_events c USING (user_id, page_path)
WHERE starts_with(page_path, '/item/') AND v.action = 'view' AND c.action = 'click'
  AND c.event_ts BETWEEN v.event_ts AND v.event_ts + INTERVAL 10 MINUTE
