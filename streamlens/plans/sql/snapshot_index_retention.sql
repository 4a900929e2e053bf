WITH documents AS (
  SELECT * REPLACE (make_timestamp(epoch_us(processed_at)) AS processed_at) FROM click_snapshots
)
SELECT doc_id, user_id, total_clicks, processed_at
FROM documents
QUALIFY row_number() OVER (PARTITION BY processed_at, user_id
                           ORDER BY total_clicks DESC, doc_id) = 1
    AND (processed_at >= max(processed_at) OVER () - INTERVAL 48 HOUR
         OR processed_at = max(processed_at) OVER (PARTITION BY processed_at::DATE))
