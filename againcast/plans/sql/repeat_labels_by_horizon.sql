WITH observed AS (
    SELECT *, min(event_time) OVER (PARTITION BY user_id, product_id) AS cutoff_time
    FROM {{purchases}} WHERE event_time <= TIMESTAMP '2025-07-01'
), pairs AS (
    SELECT user_id, product_id, unnest([7, 30, 90]) AS horizon_days, cutoff_time,
        min(event_time) FILTER (event_time > cutoff_time) AS next_purchase_time
    FROM observed GROUP BY user_id, product_id, cutoff_time
)
SELECT *,
    coalesce(next_purchase_time <= cutoff_time + to_days(horizon_days), false)::INT AS will_repurchase,
    cutoff_time + to_days(horizon_days) > TIMESTAMP '2025-07-01' AS is_censored
FROM pairs
