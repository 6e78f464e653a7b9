SELECT date_trunc('month', date)::DATE AS month, product, count(viewed) AS view_count,
       count(DISTINCT user_id) AS unique_viewers, count(sale) AS transaction_count,
       sum(quantity * price)::VARCHAR::DECIMAL(38, 2)::DOUBLE AS total_revenue,
       transaction_count / nullif(view_count, 0) AS sales_per_view
FROM (
    SELECT *, 1 AS sale FROM sales_data
    UNION ALL BY NAME
    SELECT user_id, timestamp::DATE AS date, page[4:] AS product, 1 AS viewed
    FROM user_events
    WHERE event_type = 'view' AND starts_with(page, '/p/')
)
WHERE date IS NOT NULL AND product IS NOT NULL
GROUP BY 1, 2
