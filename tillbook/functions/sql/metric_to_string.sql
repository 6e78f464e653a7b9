SELECT date, region, total_quantity::VARCHAR AS total_quantity,
       regexp_replace(total_revenue::DECIMAL(38, 2)::VARCHAR, '0$', '') AS total_revenue,
       transaction_count::VARCHAR AS transaction_count
FROM {{history_daily_sales}}
