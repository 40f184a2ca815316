WITH known AS (
    SELECT *, max(event_time) OVER (PARTITION BY user_id) AS as_of
    FROM (
        SELECT user_id, product_id, event_type, amount::DOUBLE AS amount, event_time
        FROM {{usable_events}} WHERE event_time < TIMESTAMP '2025-07-01'
        UNION ALL
        SELECT user_id, product_id, event_type, sent_amount, event_time
        FROM {{valid_messages}} WHERE received_at >= TIMESTAMP '2025-07-01')
)
SELECT c.user_id, c.product_id, c.as_of AS last_event_time, unnest({{training_features}})
FROM (SELECT DISTINCT user_id, product_id, as_of FROM known WHERE event_type = 'purchase') c
JOIN known e ON e.user_id = c.user_id
GROUP BY c.user_id, c.product_id, c.as_of
