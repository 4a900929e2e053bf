SELECT consumer, c.topic, c.partition_id, batch_id, committed_at,
       max(msg_offset) + 1 AS available_offset,
       greatest(available_offset - any_value(end_offset), 0) AS offset_lag
FROM unique_commits c
LEFT JOIN all_messages m
  ON m.topic = c.topic AND m.partition_id = c.partition_id AND broker_ts <= committed_at
GROUP BY 1, 2, 3, 4, 5
