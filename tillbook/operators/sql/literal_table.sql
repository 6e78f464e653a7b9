WITH known(event_type, stage) AS (
    VALUES ('sign_in', 'account'), ('sign_out', 'account'), ('view', 'browse'), ('search', 'browse'),
           ('tap', 'engage'), ('scroll', 'engage'), ('basket_add', 'purchase'), ('buy', 'purchase')
)
SELECT event_type, stage, coalesce(events, 0) AS event_count
FROM known
FULL JOIN (SELECT event_type, count(*) AS events FROM user_events GROUP BY 1) USING (event_type)
