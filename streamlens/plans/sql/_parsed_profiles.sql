-- The records of profile messages and of successful service calls.
SELECT *,
       record ->> 'gender' AS gender,
       record ->> 'email' AS email,
       record ->> 'nat' AS nationality,
       record ->> 'phone' AS phone,
       record ->> '$.name.first' AS first_name,
       record ->> '$.name.last' AS last_name,
       record ->> '$.location.timezone.description' AS timezone_desc,
       record ->> '$.location.city' AS city,
       record ->> '$.location.country' AS country
FROM (SELECT * EXCLUDE (doc, records),
             unnest(records) AS record, (generate_subscripts(records, 1) - 1)::INT AS record_no
      FROM (SELECT *, json_extract(doc, '$.results[*]') AS records
            FROM (SELECT partition_id, msg_offset, broker_ts, doc FROM payload_objects
                  WHERE feed = 'profile'
                  UNION ALL BY NAME
                  SELECT response_id, finished_at, doc FROM service_calls)))
