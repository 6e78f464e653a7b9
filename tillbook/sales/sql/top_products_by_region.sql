WITH products AS (
    SELECT date_trunc('month', date)::DATE AS month, region, product,
           sum(quantity)::BIGINT AS total_quantity,
           sum(quantity * price)::VARCHAR::DECIMAL(38, 2)::DOUBLE AS total_revenue
    FROM {{complete_sales}}
    WHERE product IS NOT NULL
    GROUP BY ALL
)
SELECT month, region,
       row_number() OVER (PARTITION BY month, region ORDER BY total_revenue DESC, product)::INT AS position,
       product, total_quantity, total_revenue
FROM products
QUALIFY position <= 10
