SELECT file_name, user_id, event_type, timestamp, page, session_id, device_type
FROM {{event_records}}
WHERE is_current
