WITH item_views AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS n
  FROM ordered_views WHERE starts_with(page_path, '/item/')
), linked AS (
  SELECT a.page_path AS item_path, b.page_path AS other_path, count(DISTINCT user_id) AS user_count
  FROM item_views a JOIN item_views b USING (user_id)
  WHERE abs(a.n - b.n) <= 3 AND a.page_path <> b.page_path
    AND abs(epoch_us(a.event_ts) - epoch_us(b.event_ts)) <= 1800000000
  GROUP BY 1, 2
)
SELECT item_path,
       (row_number() OVER (PARTITION BY item_path ORDER BY user_count DESC, other_path))::INT
         AS place,
       other_path, user_count
FROM linked
QUALIFY place <= 5
