SELECT DISTINCT * FROM all_messages
