-- The events in the current files.
SELECT user_id, event_type, timestamp, page, session_id, device_type
FROM {{event_records}}
WHERE is_current
