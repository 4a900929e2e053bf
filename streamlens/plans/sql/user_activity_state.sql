SELECT user_id, min(event_ts) AS first_seen, max(event_ts) AS last_seen,
       count(DISTINCT event_ts::DATE) AS active_days,
       count(*) FILTER (action = 'click') AS click_count,
       last(page_url ORDER BY event_ts, partition_id, msg_offset)
         FILTER (action = 'view' AND page_url IS NOT NULL) AS last_page
FROM stream_events
WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
GROUP BY 1
