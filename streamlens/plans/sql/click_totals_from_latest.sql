SELECT user_id, count(*) AS total_clicks
FROM stream_clicks
LEFT JOIN (SELECT partition_id, max(msg_offset) AS skipped FROM stream_events
           WHERE broker_ts < TIMESTAMP '2025-03-05' GROUP BY 1) USING (partition_id)
WHERE skipped IS NULL OR msg_offset > skipped
GROUP BY 1
