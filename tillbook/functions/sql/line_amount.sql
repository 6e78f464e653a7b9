SELECT *, quantity * price AS amount FROM sales_data
