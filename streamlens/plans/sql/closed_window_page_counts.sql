SELECT time_bucket(INTERVAL 10 MINUTE, event_ts) AS window_start, page_path,
       count(*) AS event_count, count(*) FILTER (action = 'click') AS click_count
FROM timely_events
WHERE window_start + INTERVAL 130 MINUTE <= (SELECT max(event_ts) FROM timely_events)
GROUP BY 1, 2
