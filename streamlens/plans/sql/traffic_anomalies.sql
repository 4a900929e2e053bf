WITH hours AS (
  SELECT unnest(generate_series(date_trunc('hour', min(received_at)), max(received_at),
                                INTERVAL 1 HOUR)) AS hour_start
  FROM archived_events
), counts AS (
  SELECT hour_start, count(received_at) AS event_count
  FROM hours LEFT JOIN archived_events ON date_trunc('hour', received_at) = hour_start
  GROUP BY 1
)
SELECT c.hour_start, c.event_count, median(e.event_count)::BIGINT AS baseline,
       CASE WHEN c.event_count > 3 * baseline + 20 THEN 'spike'
            WHEN baseline > 3 * c.event_count + 20 THEN 'drop' ELSE 'normal' END AS verdict
FROM counts c
JOIN counts e ON hour(e.hour_start) = hour(c.hour_start)
 AND c.hour_start::DATE - e.hour_start::DATE BETWEEN 1 AND 7
GROUP BY 1, 2
HAVING count(*) = 7
