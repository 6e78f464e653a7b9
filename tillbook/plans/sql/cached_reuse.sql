SELECT * FROM {{sales_totals}}
