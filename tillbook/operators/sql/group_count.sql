SELECT device_type, event_type, event_count FROM {{history_device_counts}}
