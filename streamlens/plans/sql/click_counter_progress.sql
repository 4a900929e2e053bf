WITH dated AS (
  SELECT partition_id, msg_offset,
         min(broker_ts::DATE) OVER (PARTITION BY partition_id ORDER BY msg_offset DESC) AS day,
         max(msg_offset) OVER (PARTITION BY partition_id) AS last_offset
  FROM stream_events
)
SELECT dense_rank() OVER (ORDER BY day) - 1 AS batch_id, partition_id,
       min(msg_offset) AS start_offset, max(msg_offset) + 1 AS end_offset, count(*) AS rows_read,
       max(last_offset) - max(msg_offset) AS offset_lag
FROM dated
GROUP BY day, partition_id
