SELECT user_id, arg_max(total, processed_at) AS total_clicks, max(processed_at) AS last_snapshot,
       max(processed_at) = (SELECT max(processed_at) FROM snapshot_totals) AS is_current
FROM snapshot_totals
GROUP BY 1
