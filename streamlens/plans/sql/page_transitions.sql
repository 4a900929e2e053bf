SELECT from_path, page_path AS to_path, count(*) AS moves, count(DISTINCT user_id) AS user_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_path) AS move_share
FROM ordered_views
WHERE from_path <> page_path
GROUP BY 1, 2
