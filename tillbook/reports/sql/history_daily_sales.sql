-- The daily sales report of the history. The detour through text rounds halves away from zero.
SELECT date, region, sum(quantity)::BIGINT AS total_quantity,
       sum(quantity * price)::VARCHAR::DECIMAL(38, 2)::DOUBLE AS total_revenue,
       count(*) AS transaction_count
FROM sales_data
GROUP BY date, region
