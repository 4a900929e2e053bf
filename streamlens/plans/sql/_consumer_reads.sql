-- Each message for each consumer of its topic, and whether that consumer has yet to read it.
SELECT *, committed_offset IS NULL OR msg_offset >= committed_offset AS is_pending
FROM (SELECT DISTINCT consumer, topic FROM offset_commits)
JOIN unique_messages USING (topic)
LEFT JOIN (SELECT consumer, topic, partition_id, arg_max(end_offset, batch_id) AS committed_offset
           FROM offset_commits GROUP BY 1, 2, 3) USING (consumer, topic, partition_id)
