WITH at_risk AS (
    SELECT user_id, count(*) AS scored_products, max(probability) AS best_probability
    FROM {{current_scores}} GROUP BY user_id HAVING bool_and(probability < 0.3::DOUBLE)
)
SELECT r.*, count(e.event_time) AS purchase_count, coalesce(sum(e.amount), 0)::DOUBLE AS total_spend,
    max(e.event_time) AS last_purchase_time
FROM at_risk r
LEFT JOIN shop_events e ON e.user_id = r.user_id AND e.event_type = 'purchase'
    AND e.event_time < TIMESTAMP '2025-07-01'
GROUP BY ALL
