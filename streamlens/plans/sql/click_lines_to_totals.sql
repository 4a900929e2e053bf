SELECT user_id, count(*) AS total_clicks
FROM parsed_clicks
WHERE feed = 'line' AND action = 'click'
GROUP BY 1
