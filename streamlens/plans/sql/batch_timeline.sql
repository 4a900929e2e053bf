SELECT time_bucket(INTERVAL 5 SECOND, broker_ts) AS interval_start, partition_id,
       min(msg_offset) AS start_offset, max(msg_offset) + 1 AS end_offset,
       count(*) AS messages, sum(value_bytes)::BIGINT AS value_bytes
FROM unique_messages
WHERE feed = 'click'
GROUP BY 1, 2
