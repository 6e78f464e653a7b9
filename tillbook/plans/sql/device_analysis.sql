SELECT device_type, event_type, count(*) AS event_count,
       count(DISTINCT user_id) AS unique_users, count(DISTINCT session_id) AS unique_sessions
FROM {{uploaded_events}}
GROUP BY device_type, event_type
