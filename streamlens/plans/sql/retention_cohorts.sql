WITH members AS (
  SELECT user_id, date_trunc('week', make_timestamp(epoch_us(signed_up_at)))::DATE AS cohort_week,
         count(*) OVER (PARTITION BY cohort_week) AS cohort_size
  FROM user_accounts
)
SELECT cohort_week, ((received_at::DATE - cohort_week) // 7)::INT AS week_no, cohort_size,
       count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention
FROM members
JOIN archived_events USING (user_id)
WHERE received_at >= cohort_week
GROUP BY 1, 2, 3
