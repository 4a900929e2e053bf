-- The topic's distinct records that have an address, numbered in their order as seq.
SELECT *, row_number() OVER (ORDER BY broker_ts, partition_id, msg_offset, record_no) AS seq
FROM (SELECT DISTINCT * FROM topic_records WHERE email <> '')
