SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, user_id, count(*) AS click_count
FROM (SELECT user_id, unnest([half_hour, half_hour - INTERVAL 30 MINUTE]) AS window_start
      FROM (SELECT user_id, time_bucket(INTERVAL 30 MINUTE, event_ts) AS half_hour
            FROM stream_clicks WHERE event_ts IS NOT NULL))
GROUP BY 1, 3
