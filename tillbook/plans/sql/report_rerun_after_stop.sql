WITH sales AS {{sales_records}}, events AS {{event_records}}
SELECT run_no, run_no <> 2 AS completed,
       nullif((SELECT count(*) FROM sales WHERE if(run_no > 1, is_current, is_first)), 0)
           AS sales_records,
       (SELECT sum(quantity) FROM sales WHERE if(run_no > 1, is_current, is_first))::BIGINT
           AS sales_quantity,
       nullif((SELECT count(*) FROM events WHERE if(run_no = 3, is_current, is_first)), 0)
           AS event_records,
       (SELECT sum(quantity) FROM sales WHERE if(run_no = 3, is_current, is_first))::BIGINT
           AS summary_quantity,
       nullif((SELECT count(*) FROM events WHERE if(run_no = 3, is_current, is_first)), 0)
           AS summary_events
FROM (VALUES (1), (2), (3)) AS runs(run_no)
