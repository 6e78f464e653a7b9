SELECT * FROM sales_data ORDER BY date NULLS FIRST, region NULLS FIRST
