SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(committed_at)) AS committed_at)
FROM offset_commits
