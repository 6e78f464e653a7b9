WITH days AS (
    SELECT date, region, total_revenue, round(total_revenue * 100) AS cents
    FROM {{history_daily_sales}}
    WHERE date IS NOT NULL AND region IS NOT NULL AND total_revenue IS NOT NULL
), centred AS (
    SELECT *, median(cents) OVER (PARTITION BY region, dayofweek(date)) AS usual FROM days
), spread AS (
    SELECT *, median(abs(cents - usual)) OVER peers AS spread, count(*) OVER peers AS peer_count
    FROM centred
    WINDOW peers AS (PARTITION BY region, dayofweek(date))
)
SELECT date, region, total_revenue, usual / 100 AS usual_revenue, (cents - usual) / spread AS score
FROM spread
WHERE peer_count >= 8 AND spread > 0 AND abs(cents - usual) > 5 * spread
