SELECT coalesce(o.date, n.date) AS date, coalesce(o.region, n.region) AS region,
       CASE WHEN o.transaction_count IS NULL THEN 'added'
            WHEN n.transaction_count IS NULL THEN 'removed'
            ELSE 'changed'
       END AS change,
       o.total_quantity AS old_quantity, n.total_quantity AS new_quantity,
       o.total_revenue AS old_revenue, n.total_revenue AS new_revenue,
       o.transaction_count AS old_count, n.transaction_count AS new_count
FROM {{daily_sales_as_first_uploaded}} AS o
FULL JOIN {{daily_sales_summary}} AS n
    ON o.date IS NOT DISTINCT FROM n.date AND o.region IS NOT DISTINCT FROM n.region
WHERE (old_quantity, old_revenue, old_count) IS DISTINCT FROM (new_quantity, new_revenue, new_count)
