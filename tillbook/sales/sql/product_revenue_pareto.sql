WITH products AS (
    SELECT product, sum(quantity * price)::VARCHAR::DECIMAL(38, 2)::DOUBLE AS total_revenue
    FROM sales_data
    WHERE product IS NOT NULL
    GROUP BY product
)
SELECT *, row_number() OVER best AS position,
       sum(total_revenue) OVER best / sum(total_revenue) OVER () AS cumulative_share
FROM products
WHERE total_revenue > 0
WINDOW best AS (ORDER BY total_revenue DESC, product)
