SELECT product, count(*) AS row_count, regr_slope(ln(quantity), ln(price)) AS elasticity,
       regr_intercept(ln(quantity), ln(price)) AS intercept
FROM sales_data
WHERE product IS NOT NULL AND quantity > 0 AND price > 0
GROUP BY product
HAVING count(*) >= 30 AND max(price) > 1.01 * min(price)
