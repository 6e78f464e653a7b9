SELECT ['month_region', 'month', 'region', 'total'][grouping(month, region) + 1] AS level,
       month, region, sum(quantity)::BIGINT AS total_quantity,
       sum(quantity * price)::VARCHAR::DECIMAL(38, 2)::DOUBLE AS total_revenue,
       count(*) AS transaction_count, count(DISTINCT sales_rep) AS active_reps
FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM sales_data)
GROUP BY CUBE (month, region)
