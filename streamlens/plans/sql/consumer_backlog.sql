SELECT consumer, topic, partition_id, committed_offset, max(msg_offset) + 1 AS latest_offset,
       greatest(latest_offset - coalesce(committed_offset, min(msg_offset)), 0) AS offset_lag,
       count(*) FILTER (is_pending) AS pending, min(broker_ts) FILTER (is_pending) AS oldest_pending
FROM consumer_reads
GROUP BY 1, 2, 3, 4
