SELECT * FROM {{history_daily_sales}}
