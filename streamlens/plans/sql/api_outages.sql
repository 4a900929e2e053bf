SELECT endpoint, last_success, recovered_at, min(finished_at) AS first_failure,
       max(finished_at) AS last_failure, count(*) AS failed_calls
FROM (SELECT *,
             max(finished_at) FILTER (succeeded)
               OVER (PARTITION BY endpoint ORDER BY finished_at) AS last_success,
             min(finished_at) FILTER (succeeded)
               OVER (PARTITION BY endpoint ORDER BY finished_at DESC) AS recovered_at
      FROM service_calls)
WHERE last_success IS DISTINCT FROM finished_at
GROUP BY 1, 2, 3
HAVING count(*) >= 5
