SELECT feed, topic, partition_id, msg_offset, msg_key, msg_value,
       make_timestamp(epoch_us(broker_ts)) AS broker_ts,
       coalesce(octet_length(msg_value), 0) AS value_bytes
FROM (SELECT 'click' AS feed, * FROM click_messages
      UNION ALL BY NAME
      SELECT 'profile' AS feed, * FROM profile_messages)
