SELECT partition_id, msg_offset,
       row_number() OVER (PARTITION BY partition_id ORDER BY msg_offset) - 1 AS new_offset,
       hex(msg_key) AS key_hex, hex(msg_value) AS value_hex
FROM (SELECT DISTINCT partition_id, msg_offset, msg_key, msg_value
      FROM replay_requests JOIN click_messages USING (partition_id)
      WHERE (start_offset IS NULL OR msg_offset >= start_offset)
        AND (end_offset IS NULL OR msg_offset < end_offset))
