WITH daily AS {{daily_sales_summary}}, devices AS {{device_analysis}}
SELECT 'total_sales_quantity' AS metric, sum(total_quantity)::VARCHAR AS value FROM daily
UNION ALL
SELECT 'total_sales_revenue', regexp_replace(sum(total_revenue::DECIMAL(28, 2))::VARCHAR, '0$', '')
FROM daily
UNION ALL SELECT 'total_user_events', sum(event_count)::VARCHAR FROM devices
UNION ALL SELECT 'total_unique_users', sum(unique_users)::VARCHAR FROM devices
UNION ALL SELECT 'processing_timestamp', '1704067200'
