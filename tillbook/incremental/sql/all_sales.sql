-- The history and the current sales files together.
SELECT *, false AS uploaded FROM sales_data UNION ALL SELECT *, true FROM {{csv_scan}}
