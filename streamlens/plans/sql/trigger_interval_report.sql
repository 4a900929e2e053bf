WITH waits AS (
  SELECT interval_s, value_bytes, broker_ts,
         time_bucket(to_seconds(interval_s), broker_ts, TIMESTAMP '1970-01-01')
           + to_seconds(interval_s) AS fires_at
  FROM unique_messages, (VALUES (1), (5), (10), (60), (300)) intervals(interval_s)
  WHERE feed = 'click'
), batches AS (
  SELECT interval_s, count(*) AS messages, sum(value_bytes)::BIGINT AS value_bytes,
         sum(epoch_us(fires_at) - epoch_us(broker_ts)) / 1e6 AS waited
  FROM waits
  GROUP BY interval_s, fires_at
)
SELECT interval_s, count(*) AS batches, avg(messages) AS mean_messages,
       max(messages) AS peak_messages, max(value_bytes) AS peak_bytes,
       sum(waited) / sum(messages) AS mean_wait_s
FROM batches
GROUP BY 1
