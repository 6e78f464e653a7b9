SELECT row_number() OVER (ORDER BY date NULLS FIRST, region NULLS FIRST)::INT AS position, *
FROM {{history_daily_sales}}
QUALIFY position <= 20
