WITH logs AS (
    SELECT unnest(['old', 'new']) AS version, user_id, product_id, event_type, event_time
    FROM {{usable_events}}
    UNION ALL
    SELECT 'new', user_id, product_id, event_type, event_time
    FROM {{valid_messages}} WHERE received_at >= TIMESTAMP '2025-07-01'
), cutoffs AS (
    SELECT version, user_id, product_id, min(event_time) AS cutoff_time
    FROM logs WHERE event_type = 'purchase' GROUP BY ALL
), built AS (
    SELECT version, user_id, c.product_id,
        struct_pack(
            cutoff_time,
            events_count := count(*) FILTER (event_time <= cutoff_time),
            purchase_count := count(*) FILTER (event_time <= cutoff_time AND event_type = 'purchase'),
            product_view_count := count(*) FILTER (
                event_time <= cutoff_time AND event_type = 'view' AND e.product_id = c.product_id),
            will_repurchase := (count(*) FILTER (event_type = 'purchase' AND e.product_id = c.product_id
                AND event_time > cutoff_time AND event_time <= cutoff_time + INTERVAL 30 DAY) > 0)::INT
        ) AS example
    FROM cutoffs c JOIN logs e USING (version, user_id)
    GROUP BY version, user_id, c.product_id, cutoff_time
)
SELECT user_id, product_id, unnest(n.example),
    CASE WHEN o.version IS NULL THEN 'inserted' WHEN o.example = n.example THEN 'unchanged'
        ELSE 'updated' END AS change_type
FROM (FROM built WHERE version = 'new') n
LEFT JOIN (FROM built WHERE version = 'old') o USING (user_id, product_id)
