SELECT DISTINCT partition_id, msg_offset, user_id FROM stream_events
