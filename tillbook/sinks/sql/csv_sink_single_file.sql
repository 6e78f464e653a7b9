-- CSV does not keep the difference between an empty string and null.
SELECT * REPLACE (nullif(region, '') AS region) FROM {{history_daily_sales}}
