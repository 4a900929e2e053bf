SELECT partition_id, msg_offset, e.user_id, event_ts, action, e.page_path,
       a.user_id IS NOT NULL AS has_account, tier, page_kind, category
FROM stream_events e
LEFT JOIN user_accounts a ON a.user_id = e.user_id
LEFT JOIN site_pages p ON p.page_path = e.page_path
WHERE action IS NOT NULL
