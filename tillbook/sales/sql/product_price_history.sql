WITH days AS (
    SELECT product, date, price
    FROM sales_data
    WHERE product IS NOT NULL AND date IS NOT NULL AND price > 0
    GROUP BY product, date, price
    QUALIFY row_number() OVER (PARTITION BY product, date ORDER BY count(*) DESC, price DESC) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY product ORDER BY date)
              - row_number() OVER (PARTITION BY product, price ORDER BY date) AS run
    FROM days
)
SELECT product, min(date) AS valid_from,
       lead(min(date)) OVER (PARTITION BY product ORDER BY min(date)) AS valid_to,
       price, count(*) AS selling_days
FROM runs
GROUP BY product, price, run
