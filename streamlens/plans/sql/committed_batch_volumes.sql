WITH batches AS (
  SELECT *, lag(end_offset) OVER (PARTITION BY consumer, topic, partition_id ORDER BY batch_id)
              AS start_offset
  FROM unique_commits
)
SELECT consumer, b.topic, b.partition_id, batch_id, start_offset, end_offset,
       count(msg_offset) AS messages, coalesce(sum(value_bytes), 0)::BIGINT AS value_bytes,
       coalesce(end_offset < start_offset, false) AS rewound
FROM batches b
LEFT JOIN unique_messages m
  ON m.topic = b.topic AND m.partition_id = b.partition_id
 AND msg_offset >= coalesce(start_offset, msg_offset) AND msg_offset < end_offset
GROUP BY 1, 2, 3, 4, 5, 6
