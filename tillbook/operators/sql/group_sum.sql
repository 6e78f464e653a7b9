SELECT date, region, total_quantity FROM {{history_daily_sales}}
