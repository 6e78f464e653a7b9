SELECT date, region, total_revenue FROM {{history_daily_sales}}
