SELECT device_type, event_type, count(*) AS event_count,
       count(DISTINCT user_id) AS unique_users, count(DISTINCT session_id) AS unique_sessions,
       count(DISTINCT user_id) - count(DISTINCT user_id) FILTER (NOT uploaded) AS new_users
FROM {{all_events}}
GROUP BY device_type, event_type
