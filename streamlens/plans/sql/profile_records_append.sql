SELECT partition_id, msg_offset, record_no,
       gender, email, nationality, phone, first_name, last_name, timezone_desc, city, country,
       record ->> '$.name.title' AS title,
       record ->> '$.location.street.number' AS street_number,
       record ->> '$.location.street.name' AS street_name,
       record ->> '$.location.state' AS state,
       record ->> '$.location.postcode' AS postcode,
       record ->> '$.location.timezone.offset' AS timezone_offset
FROM topic_records
