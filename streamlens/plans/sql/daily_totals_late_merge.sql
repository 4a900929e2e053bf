SELECT event_ts::DATE AS event_date, page_path,
       count(*) FILTER (action = 'view') AS view_count,
       count(*) FILTER (action = 'click') AS click_count,
       count(DISTINCT date_trunc('week', received_at)) AS loads,
       max(date_trunc('week', received_at))::DATE AS last_load
FROM archived_events
WHERE action IN ('view', 'click') AND event_ts IS NOT NULL AND page_url IS NOT NULL
GROUP BY 1, 2
