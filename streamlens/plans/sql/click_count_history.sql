SELECT b.batch_id, user_id, count(*) AS total_clicks
FROM (SELECT DISTINCT batch_id FROM stream_events) b
JOIN stream_clicks c ON c.batch_id <= b.batch_id
GROUP BY 1, 2
