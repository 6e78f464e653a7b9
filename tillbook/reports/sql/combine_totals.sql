SELECT * FROM {{sales_totals}} POSITIONAL JOIN {{event_totals}}
