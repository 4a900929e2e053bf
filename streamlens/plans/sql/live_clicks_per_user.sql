SELECT user_id, count(*) AS total_clicks FROM stream_clicks GROUP BY 1
