SELECT date, region, metric, value
FROM {{metric_to_string}}
UNPIVOT INCLUDE NULLS (value FOR metric IN (total_quantity, total_revenue, transaction_count))
