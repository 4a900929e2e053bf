SELECT date_trunc('hour', event_ts) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
       action, count(*) AS event_count, coalesce(sum(duration_ms), 0)::BIGINT AS total_duration_ms
FROM stream_events
WHERE event_ts IS NOT NULL
GROUP BY 1, 3
