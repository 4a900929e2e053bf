SELECT batch_id,
       CASE WHEN action = 'click' THEN 'click'
            WHEN action IS NULL THEN 'rejected' ELSE 'other' END AS sink,
       count(*) AS row_count, sum(value_bytes)::BIGINT AS value_bytes
FROM stream_events
GROUP BY 1, 2
