SELECT topic, partition_id, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       sum(value_bytes)::BIGINT AS value_bytes, count(msg_key) AS keyed,
       min(broker_ts) AS first_ts, max(broker_ts) AS last_ts,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share
FROM unique_messages
GROUP BY 1, 2
