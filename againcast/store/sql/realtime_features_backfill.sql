WITH pairs AS (
    SELECT DISTINCT user_id, product_id, TIMESTAMP '2025-07-01' AS as_of
    FROM {{usable_events}} WHERE event_time <= TIMESTAMP '2025-07-01'
)
SELECT c.user_id, c.product_id, 'features:' || c.user_id || ':' || c.product_id AS cache_key,
    c.as_of AS last_updated, unnest({{live_features}})
FROM pairs c
LEFT JOIN {{usable_events}} e ON e.user_id = c.user_id
    AND e.event_time BETWEEN c.as_of - INTERVAL 30 DAY AND c.as_of
GROUP BY c.user_id, c.product_id, c.as_of
