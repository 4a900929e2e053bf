WITH delays AS (
  SELECT partition_id,
         epoch_us(max(event_ts) OVER (PARTITION BY partition_id ORDER BY msg_offset
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
           - epoch_us(event_ts) AS delay_us
  FROM (SELECT DISTINCT partition_id, msg_offset, event_ts FROM stream_events
        WHERE event_ts <= broker_ts + INTERVAL 60 SECOND)
)
SELECT partition_id, allowance_s, count(*) AS event_count,
       count(*) FILTER (delay_us > allowance_s * 1000000::BIGINT) AS late_events,
       late_events / event_count AS late_share
FROM (SELECT *, unnest([5, 60, 600, 3600, 86400]) AS allowance_s FROM delays)
GROUP BY 1, 2
