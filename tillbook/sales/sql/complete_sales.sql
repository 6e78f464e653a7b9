-- The transactions that have a date, a region and an amount.
SELECT * FROM sales_data WHERE date IS NOT NULL AND region IS NOT NULL AND quantity * price IS NOT NULL
