WITH maps AS (
  SELECT partition_id, msg_offset, -1 AS record_no, 'info' AS map_name, doc -> 'info' AS entries
  FROM payload_objects WHERE feed = 'profile'
  UNION
  SELECT partition_id, msg_offset, record_no, map_name, json_extract(record, map_name)
  FROM (SELECT *, unnest(['dob', 'registered', 'picture']) AS map_name FROM topic_records)
)
SELECT partition_id, msg_offset, record_no, map_name,
       unnest(json_keys(entries)) AS entry_key,
       unnest(json_extract_string(entries, '$.*')) AS entry_value
FROM maps
