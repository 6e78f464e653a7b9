SELECT *, amount::VARCHAR::DECIMAL(38, 2)::DOUBLE AS amount_rounded FROM {{line_amount}}
