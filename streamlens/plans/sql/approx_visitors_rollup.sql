SELECT grain, period_start, page_kind, count(*) AS event_count,
       count(DISTINCT user_id) AS approx_visitors
FROM (SELECT user_id, page_kind, unnest(['day', 'week', 'all']) AS grain,
             unnest([received_at::DATE, date_trunc('week', received_at)::DATE, NULL])
               AS period_start
      FROM archived_events LEFT JOIN site_pages USING (page_path)
      WHERE user_id IS NOT NULL)
GROUP BY 1, 2, 3
