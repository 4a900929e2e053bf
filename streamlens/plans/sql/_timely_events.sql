SELECT * FROM stream_events
WHERE event_ts BETWEEN broker_ts - INTERVAL 1 HOUR AND broker_ts + INTERVAL 1 HOUR
