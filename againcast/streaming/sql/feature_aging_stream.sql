WITH buffered AS {{buffered_messages}},
users AS (
    SELECT c.user_id, c.as_of, {{live_features}} AS f
    FROM (SELECT DISTINCT user_id, NULL AS product_id, now AS as_of FROM buffered) c
    LEFT JOIN buffered e ON e.user_id = c.user_id
        AND e.event_time BETWEEN c.as_of - INTERVAL 30 DAY AND c.as_of
    GROUP BY c.user_id, c.as_of
)
SELECT user_id, as_of, f.events_count, f.purchase_count, f.view_count, f.total_spend,
    f.days_since_last_purchase
FROM users
