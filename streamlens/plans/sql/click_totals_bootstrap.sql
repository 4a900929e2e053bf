SELECT user_id, count(*) FILTER (archived) AS archived_clicks,
       count(*) FILTER (NOT archived) AS streamed_clicks, count(*) AS total_clicks
FROM (SELECT user_id, true AS archived FROM click_archive WHERE action = 'click'
      UNION ALL
      SELECT user_id, false FROM stream_clicks)
GROUP BY 1
