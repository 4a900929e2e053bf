SELECT topic, partition_id, msg_offset, broker_ts, try(decode(msg_key)) AS key_text,
       try(decode(msg_value)) AS payload, octet_length(msg_value) AS value_bytes
FROM all_messages
