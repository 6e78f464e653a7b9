SELECT date, sum(quantity)::BIGINT AS total_quantity,
       sum(quantity * price)::VARCHAR::DECIMAL(38, 2)::DOUBLE AS total_revenue,
       count(sale) AS transaction_count, count(event) AS event_count,
       count(DISTINCT user_id) AS unique_users,
       count(DISTINCT user_id) FILTER (event_type = 'buy') AS buying_users,
       total_revenue / nullif(unique_users, 0) AS revenue_per_user
FROM (
    SELECT *, 1 AS sale FROM sales_data
    UNION ALL BY NAME SELECT *, timestamp::DATE AS date, 1 AS event FROM user_events
)
GROUP BY date
