SELECT * FROM stream_events WHERE action = 'click'
