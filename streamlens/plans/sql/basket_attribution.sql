WITH credited AS (
  SELECT a.event_id, a.user_id, last(v.page_path ORDER BY v.event_ts, v.event_id) AS item_path
  FROM archived_events a
  LEFT JOIN archived_events v
    ON v.user_id = a.user_id AND v.action = 'view' AND starts_with(v.page_path, '/item/')
   AND v.event_ts BETWEEN a.event_ts - INTERVAL 30 MINUTE AND a.event_ts
  WHERE a.action = 'click' AND a.page_path = '/basket/add'
  GROUP BY 1, 2
)
SELECT item_path, category, count(*) AS adds, count(DISTINCT user_id) AS user_count
FROM credited
LEFT JOIN site_pages ON page_path = item_path
GROUP BY 1, 2
