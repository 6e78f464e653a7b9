SELECT DISTINCT * FROM user_events
