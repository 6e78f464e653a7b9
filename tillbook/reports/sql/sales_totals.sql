SELECT sum(total_quantity)::BIGINT AS grand_total_quantity,
       sum(total_revenue::DECIMAL(28, 2))::DECIMAL(28, 2) AS grand_total_revenue,
       count(*) AS total_daily_records
FROM {{history_daily_sales}}
