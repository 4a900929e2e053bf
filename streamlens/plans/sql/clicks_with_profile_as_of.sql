SELECT c.partition_id, c.msg_offset, c.user_id, r.broker_ts AS profile_ts, city, country
FROM stream_clicks c
LEFT JOIN user_accounts a ON a.user_id = c.user_id
LEFT JOIN addressed_records r
  ON nullif(lower(trim(r.email, ' ')), '') = lower(trim(a.email, ' '))
 AND r.broker_ts <= c.broker_ts
QUALIFY row_number() OVER (PARTITION BY c.partition_id, c.msg_offset ORDER BY seq DESC) = 1
