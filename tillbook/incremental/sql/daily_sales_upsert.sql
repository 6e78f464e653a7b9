SELECT date, region, sum(quantity)::BIGINT AS total_quantity,
       sum(quantity * price)::VARCHAR::DECIMAL(38, 2)::DOUBLE AS total_revenue,
       count(*) AS transaction_count,
       CASE WHEN bool_and(uploaded) THEN 'inserted' WHEN bool_or(uploaded) THEN 'updated' ELSE 'kept' END
           AS action
FROM {{all_sales}}
GROUP BY date, region
