SELECT response_id, body AS payload
FROM api_responses
WHERE status_code BETWEEN 200 AND 299 AND body <> ''
