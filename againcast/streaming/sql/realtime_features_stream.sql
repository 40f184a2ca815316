WITH buffered AS {{buffered_messages}}
SELECT c.user_id, c.product_id, 'features:' || c.user_id || ':' || c.product_id AS cache_key,
    c.as_of AS last_updated, unnest({{live_features}})
FROM (SELECT DISTINCT user_id, product_id, last_updated AS as_of FROM buffered) c
LEFT JOIN buffered e ON e.user_id = c.user_id AND e.event_time >= c.as_of - INTERVAL 30 DAY
GROUP BY c.user_id, c.product_id, c.as_of
