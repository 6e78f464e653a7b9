WITH days AS (SELECT DISTINCT region, date FROM sales_data)
SELECT a.region, a.date + 1 AS gap_start, min(b.date) - 1 AS gap_end,
       (min(b.date) - a.date - 1)::INT AS missing_days
FROM days AS a JOIN days AS b ON a.region = b.region AND b.date > a.date
GROUP BY a.region, a.date
HAVING missing_days > 0
