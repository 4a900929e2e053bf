WITH dated AS (
  SELECT *, event_ts::DATE AS event_date FROM archived_events
  WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
), started AS (
  SELECT user_id, event_date, min(event_ts) AS t1 FROM dated
  WHERE action = 'view' AND page_path = '/start' GROUP BY 1, 2
), viewed AS (
  SELECT user_id, event_date, min(event_ts) AS t2
  FROM dated JOIN started USING (user_id, event_date)
  WHERE action = 'view' AND starts_with(page_path, '/item/') AND event_ts >= t1 GROUP BY 1, 2
), added AS (
  SELECT user_id, event_date, min(event_ts) AS t3
  FROM dated JOIN viewed USING (user_id, event_date)
  WHERE action = 'click' AND page_path = '/basket/add' AND event_ts >= t2 GROUP BY 1, 2
), paid AS (
  SELECT user_id, event_date, min(event_ts) AS t4
  FROM dated JOIN added USING (user_id, event_date)
  WHERE action = 'view' AND page_path = '/checkout' AND event_ts >= t3 GROUP BY 1, 2
)
SELECT event_date, count(t1) AS started, count(t2) AS viewed_item, count(t3) AS added,
       count(t4) AS checked_out
FROM started
LEFT JOIN viewed USING (user_id, event_date)
LEFT JOIN added USING (user_id, event_date)
LEFT JOIN paid USING (user_id, event_date)
GROUP BY 1
