WITH present AS (
  SELECT topic, partition_id, msg_offset, count(*) AS copies,
         lead(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) AS next_offset
  FROM all_messages
  GROUP BY 1, 2, 3
)
SELECT topic, partition_id, msg_offset AS start_offset, msg_offset + 1 AS end_offset,
       'repeat' AS finding, copies
FROM present WHERE copies > 1
UNION ALL
SELECT topic, partition_id, msg_offset + 1, next_offset, 'gap', 0
FROM present WHERE next_offset > msg_offset + 1
