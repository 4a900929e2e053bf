SELECT user_id, count(*) AS total_clicks, max(batch_id) AS last_batch_id
FROM stream_clicks
WHERE user_id IS NOT NULL
GROUP BY 1
