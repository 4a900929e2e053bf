SELECT * REPLACE (make_timestamp(epoch_us(finished_at)) AS finished_at,
                  CASE WHEN status_code BETWEEN 200 AND 299 THEN doc END AS doc),
       coalesce(status_code BETWEEN 200 AND 299, false) AS succeeded
FROM api_responses
JOIN (SELECT response_id, doc FROM payload_objects WHERE feed = 'call') USING (response_id)
