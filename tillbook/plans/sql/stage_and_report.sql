SELECT 'sales' AS folder, (SELECT count(DISTINCT file_name) FROM sales_csv) AS file_count,
       count(*) AS record_count
FROM {{csv_scan}}
UNION ALL
SELECT 'events', (SELECT count(DISTINCT file_name) FROM events_csv), count(*) FROM {{uploaded_events}}
UNION ALL SELECT 'daily_sales_summary', 1, count(*) FROM {{daily_sales_summary}}
UNION ALL SELECT 'device_analysis', 1, count(*) FROM {{device_analysis}}
UNION ALL SELECT 'summary_report', 1, 5
