WITH users AS (
    SELECT c.user_id, c.as_of, {{training_features}} AS f, {{habit_features}} AS habits
    FROM (SELECT DISTINCT user_id, NULL AS product_id, TIMESTAMP '2025-07-01' AS as_of FROM shop_events) c
    JOIN {{usable_events}} e ON e.user_id = c.user_id AND e.event_time <= c.as_of
    GROUP BY c.user_id, c.as_of
)
SELECT user_id, as_of AS feature_timestamp, f.events_count, f.amount_max, f.amount_mean, f.amount_min,
    f.amount_sum, f.total_spend, f.avg_transaction_amount,
    f.days_since_last_purchase::DOUBLE AS days_since_last_purchase,
    f.purchase_count, f.view_count, f.view_to_purchase_ratio, unnest(habits)
FROM users
