SELECT consumer, topic, date_trunc('hour', committed_at) AS hour_start, count(*) AS messages,
       avg(epoch_us(committed_at) - epoch_us(broker_ts)) / 1e6 AS mean_latency_s
FROM (SELECT *, lag(end_offset) OVER (PARTITION BY consumer, topic, partition_id ORDER BY batch_id)
                AS start_offset
      FROM unique_commits)
JOIN unique_messages USING (topic, partition_id)
WHERE msg_offset < end_offset AND msg_offset >= coalesce(start_offset, msg_offset)
GROUP BY 1, 2, 3
