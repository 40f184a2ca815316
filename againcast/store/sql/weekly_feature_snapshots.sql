WITH weeks AS (
    SELECT user_id, NULL AS product_id,
        unnest(generate_series(TIMESTAMP '2025-01-06', TIMESTAMP '2025-06-30', INTERVAL 7 DAY)) AS as_of
    FROM (SELECT DISTINCT user_id FROM shop_events)
), snapshots AS (
    SELECT c.user_id, c.as_of, {{training_features}} AS f
    FROM weeks c JOIN {{usable_events}} e ON e.user_id = c.user_id AND e.event_time <= c.as_of
    GROUP BY c.user_id, c.as_of
)
SELECT user_id, as_of AS feature_timestamp, f.events_count, f.purchase_count, f.view_count,
    f.total_spend, f.avg_transaction_amount, f.view_to_purchase_ratio, f.days_since_last_purchase
FROM snapshots
