-- The members of the sales dimensions and their totals, without the keys, whose values are arbitrary.
WITH members AS (
    SELECT *, unnest(['region', 'product', 'sales_rep']) AS dimension, unnest([region, product, sales_rep]) AS member
    FROM {{all_sales}}
)
SELECT dimension, member, if(bool_and(uploaded), 2, 1) AS first_load, count(*) AS transaction_count,
       sum(quantity)::BIGINT AS total_quantity,
       sum(quantity * price)::VARCHAR::DECIMAL(38, 2)::DOUBLE AS total_revenue
FROM members
GROUP BY dimension, member
