SELECT sum(event_count)::BIGINT AS grand_total_events, sum(unique_users)::BIGINT AS total_unique_users
FROM {{history_device_counts}}
