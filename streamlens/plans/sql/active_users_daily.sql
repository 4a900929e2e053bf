WITH active AS (
  SELECT DISTINCT user_id, received_at::DATE AS active_on,
         min(received_at::DATE) OVER (PARTITION BY user_id) AS first_on
  FROM archived_events WHERE user_id IS NOT NULL
)
SELECT activity_date,
       count(DISTINCT user_id) FILTER (active_on = activity_date) AS users_1d,
       count(DISTINCT user_id) FILTER (active_on > activity_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d,
       count(DISTINCT user_id) FILTER (first_on = activity_date) AS new_users
FROM (SELECT DISTINCT active_on AS activity_date FROM active)
JOIN active ON active_on BETWEEN activity_date - 27 AND activity_date
GROUP BY 1
