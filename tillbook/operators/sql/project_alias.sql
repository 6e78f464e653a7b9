SELECT date AS sold_on, region, quantity AS units, price AS unit_price FROM sales_data
