SELECT ['device_event', 'device', 'event', 'total'][grouping(device_type, event_type) + 1] AS level,
       device_type, event_type, count(*) AS event_count,
       count(DISTINCT user_id) AS unique_users, count(DISTINCT session_id) AS unique_sessions
FROM user_events
GROUP BY CUBE (device_type, event_type)
