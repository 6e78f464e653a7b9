-- The days that are forecast, with their actual revenue and that of the last week before the cutoff.
WITH daily AS (
    SELECT * FROM {{history_daily_sales}} WHERE region IS NOT NULL AND total_revenue IS NOT NULL
), days AS (
    SELECT region, unnest(range(28))::INT AS ahead
    FROM daily
    WHERE date < DATE '2023-11-01'
    GROUP BY region
    HAVING count(*) >= 56
)
SELECT days.region, DATE '2023-11-01' + ahead AS date,
       coalesce(actual.total_revenue, 0) AS actual_revenue,
       coalesce(earlier.total_revenue, 0) AS baseline_revenue
FROM days
LEFT JOIN daily AS actual ON actual.region = days.region AND actual.date = DATE '2023-11-01' + ahead
LEFT JOIN daily AS earlier ON earlier.region = days.region AND earlier.date = DATE '2023-10-25' + ahead % 7
