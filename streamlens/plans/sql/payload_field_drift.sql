WITH inspected AS (
  SELECT DISTINCT feed, partition_id, msg_offset, 0, broker_ts, doc
  FROM payload_objects WHERE feed = 'click'
  UNION ALL
  SELECT DISTINCT 'profile', partition_id, msg_offset, record_no, broker_ts, record
  FROM topic_records
), fields AS (
  SELECT feed, broker_ts, unnest(json_keys(doc)) AS field_name,
         unnest(json_type(doc, '$.*')) AS kind
  FROM inspected
)
SELECT feed, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS objects, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen,
       CASE feed
         WHEN 'click'
         THEN field_name IN ('user_id', 'timestamp', 'page_url', 'action', 'duration_ms')
         ELSE field_name IN ('gender', 'name', 'location', 'email', 'phone', 'nat',
                             'login', 'dob', 'registered', 'id', 'picture') END AS declared
FROM fields
GROUP BY 1, 2, 3
