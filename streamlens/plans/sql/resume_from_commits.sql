SELECT consumer, user_id, count(*) AS new_clicks
FROM consumer_reads
JOIN (SELECT DISTINCT feed, partition_id, msg_offset, user_id FROM stream_clicks)
  USING (feed, partition_id, msg_offset)
WHERE is_pending
GROUP BY 1, 2
