SELECT date, region, sum(quantity)::BIGINT AS total_quantity,
       sum(quantity * price)::VARCHAR::DECIMAL(38, 2)::DOUBLE AS total_revenue,
       count(*) AS transaction_count,
       coalesce(date BETWEEN DATE '2023-11-24' AND DATE '2023-11-30', false) AS rebuilt
FROM {{all_sales}}
WHERE rebuilt OR NOT uploaded
GROUP BY date, region
