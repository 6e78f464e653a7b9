SELECT * FROM {{history_device_counts}}
