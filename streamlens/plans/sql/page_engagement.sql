SELECT page_path, any_value(page_kind) AS page_kind,
       count(*) FILTER (action = 'view') AS view_count,
       count(*) FILTER (action = 'click') AS click_count,
       count(DISTINCT user_id) AS visitors, click_count / nullif(view_count, 0) AS click_rate,
       avg(duration_ms) FILTER (action = 'view' AND duration_ms >= 0) AS mean_dwell_ms
FROM (SELECT * FROM archived_events WHERE action IN ('view', 'click') AND page_url IS NOT NULL)
FULL JOIN site_pages USING (page_path)
GROUP BY 1
