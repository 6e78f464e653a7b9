SELECT 'sales' AS dataset, count(*) AS row_count FROM sales_data
UNION ALL SELECT 'events', count(*) FROM user_events
