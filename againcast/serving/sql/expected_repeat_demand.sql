WITH prices AS (
    SELECT product_id, avg(amount) AS mean_price
    FROM shop_events
    WHERE event_type = 'purchase' AND amount > 0
        AND event_time >= TIMESTAMP '2025-06-01' AND event_time < TIMESTAMP '2025-07-01'
    GROUP BY product_id
)
SELECT product_id, count(*) AS scored_users, sum(probability) AS expected_buyers, mean_price,
    expected_buyers * mean_price AS expected_revenue
FROM {{current_scores}} LEFT JOIN prices USING (product_id)
GROUP BY product_id, mean_price
