SELECT make_timestamp(epoch_us(processed_at)) AS processed_at, user_id, max(total_clicks) AS total
FROM click_snapshots
GROUP BY 1, 2
