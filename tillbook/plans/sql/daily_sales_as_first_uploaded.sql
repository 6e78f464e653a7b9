-- The daily sales report of each file's first upload.
SELECT date, region, sum(quantity)::BIGINT AS total_quantity,
       sum(quantity * price)::VARCHAR::DECIMAL(38, 2)::DOUBLE AS total_revenue,
       count(*) AS transaction_count
FROM {{sales_records}} WHERE is_first
GROUP BY date, region
