SELECT date, product, price, price::VARCHAR::DECIMAL(38, 2)::DOUBLE AS price_rounded FROM sales_data
