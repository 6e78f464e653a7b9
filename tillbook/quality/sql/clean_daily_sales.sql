SELECT date, region, sum(quantity)::BIGINT AS total_quantity,
       sum(quantity * price)::VARCHAR::DECIMAL(38, 2)::DOUBLE AS total_revenue,
       count(*) AS transaction_count
FROM (
    SELECT DISTINCT date, usual_label AS region, product, quantity, price, sales_rep
    FROM sales_data LEFT JOIN {{label_variants}} ON column_name = 'region' AND label = region
)
GROUP BY date, region
