-- Click messages and log lines with their five event fields.
SELECT *,
       CASE WHEN json_type(doc, 'user_id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> 'user_id' AS INTEGER) END AS user_id,
       CASE WHEN json_type(doc, 'timestamp') IN ('BIGINT', 'UBIGINT')
            THEN make_timestamp(try_cast(doc ->> 'timestamp' AS BIGINT) * 1000000)
            WHEN regexp_matches(doc ->> 'timestamp', '^\d{4}-.*:.*(Z|[+-]\d\d:?\d\d)$')
            THEN make_timestamp(epoch_us(try_cast(doc ->> 'timestamp' AS TIMESTAMPTZ)))
            WHEN regexp_matches(doc ->> 'timestamp', '^\d{4}-')
            THEN try_cast(doc ->> 'timestamp' AS TIMESTAMP) END AS event_ts,
       doc ->> 'page_url' AS page_url,
       regexp_extract(doc ->> 'page_url', '^[^?#]*') AS page_path,
       doc ->> 'action' AS action,
       CASE WHEN json_type(doc, 'duration_ms') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> 'duration_ms' AS BIGINT) END AS duration_ms
FROM payload_objects
WHERE feed IN ('click', 'line')
