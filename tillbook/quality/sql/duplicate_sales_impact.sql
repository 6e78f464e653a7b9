SELECT date, region, count(*) AS transaction_count, count(*) FILTER (surplus) AS surplus_rows,
       sum(quantity) FILTER (surplus)::BIGINT AS surplus_quantity,
       sum(quantity * price) FILTER (surplus)::VARCHAR::DECIMAL(38, 2)::DOUBLE AS surplus_revenue
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY date, region, product, quantity, price, sales_rep) > 1 AS surplus
    FROM sales_data
)
GROUP BY date, region
HAVING surplus_rows > 0
