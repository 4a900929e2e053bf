SELECT doc ->> 'device' AS device, doc ->> '$.app.build' AS app_build, action, count(*) AS records
FROM stream_events
WHERE doc IS NOT NULL
GROUP BY 1, 2, 3
