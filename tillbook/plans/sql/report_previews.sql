SELECT * FROM (
    SELECT 'daily_sales_summary' AS report,
           row_number() OVER (ORDER BY date NULLS FIRST, region NULLS FIRST)::INT AS position, *
    FROM {{history_daily_sales}}
    UNION ALL BY NAME
    SELECT 'device_analysis' AS report,
           row_number() OVER (ORDER BY device_type NULLS FIRST, event_type NULLS FIRST)::INT AS position, *
    FROM {{history_device_counts}}
)
WHERE position <= 20
