-- The events of the click topic, with the number of the day on which each arrived as batch_id.
SELECT *, dense_rank() OVER (ORDER BY broker_ts::DATE) - 1 AS batch_id
FROM parsed_clicks
WHERE feed = 'click'
