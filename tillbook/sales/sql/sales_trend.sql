WITH daily AS (
    SELECT date, region, total_revenue, total_revenue::DECIMAL(28, 2) AS exact
    FROM {{history_daily_sales}}
)
SELECT a.date, a.region, a.total_revenue,
       sum(b.exact) FILTER (b.date > a.date - 7)::DOUBLE AS revenue_7d,
       sum(b.exact) FILTER (b.date >= date_trunc('month', a.date))::DOUBLE AS revenue_month_to_date,
       max(b.total_revenue) FILTER (b.date = a.date - 364) AS revenue_year_before
FROM daily AS a JOIN daily AS b ON a.region IS NOT DISTINCT FROM b.region AND b.date <= a.date
GROUP BY a.date, a.region, a.total_revenue
