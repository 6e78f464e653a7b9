SELECT device_type, event_type, unique_users, unique_sessions FROM {{history_device_counts}}
