SELECT date, region, sum(quantity)::BIGINT AS total_quantity,
       sum(quantity * price)::VARCHAR::DECIMAL(38, 2)::DOUBLE AS total_revenue,
       count(*) AS transaction_count
FROM {{csv_scan}}
GROUP BY date, region
