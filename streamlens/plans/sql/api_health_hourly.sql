SELECT endpoint, date_trunc('hour', finished_at) AS hour_start, count(*) AS calls,
       count(*) FILTER (c.succeeded) AS succeeded,
       count(*) FILTER (status_code IS NULL) AS unanswered,
       count(status_code) FILTER (NOT c.succeeded) AS failed,
       coalesce(sum(json_array_length(doc, 'results')), 0)::BIGINT AS records,
       list(elapsed_ms ORDER BY elapsed_ms NULLS LAST)[(95 * count(elapsed_ms) + 99) // 100]
         AS p95_ms
FROM service_calls c
GROUP BY 1, 2
