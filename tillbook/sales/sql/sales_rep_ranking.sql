WITH reps AS (
    SELECT date_trunc('quarter', date)::DATE AS quarter, region, sales_rep,
           count(*) AS transaction_count, count(*) FILTER (quantity < 0) AS return_count,
           sum(quantity * price)::VARCHAR::DECIMAL(38, 2)::DOUBLE AS total_revenue
    FROM {{complete_sales}}
    WHERE sales_rep IS NOT NULL
    GROUP BY ALL
)
SELECT *, rank() OVER (peers ORDER BY total_revenue DESC) AS revenue_rank,
       total_revenue / nullif(greatest(sum(total_revenue::DECIMAL(28, 2)) OVER peers, 0), 0)
           AS revenue_share
FROM reps
WINDOW peers AS (PARTITION BY quarter, region)
