SELECT partition_id, msg_offset, -1 AS record_no,
       CASE WHEN value_bytes = 0 THEN 'empty'
            WHEN doc IS NULL THEN 'unreadable'
            WHEN coalesce(json_type(doc, 'results'), 'NULL') = 'NULL' THEN 'no_results'
            WHEN json_type(doc, 'results') <> 'ARRAY' THEN 'not_array'
            WHEN json_array_length(doc, 'results') = 0 THEN 'empty_results' END AS reason
FROM payload_objects
WHERE feed = 'profile' AND reason IS NOT NULL
UNION
SELECT partition_id, msg_offset, record_no,
       CASE WHEN json_type(record) = 'OBJECT' THEN 'no_email' ELSE 'null_record' END
FROM topic_records
WHERE coalesce(email, '') = ''
