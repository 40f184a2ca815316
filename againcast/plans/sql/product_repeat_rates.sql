WITH buyers AS (
    SELECT c.user_id, c.product_id, cutoff_time,
        min(epoch_us(e.event_time) - epoch_us(cutoff_time)) / 86400000000 AS days
    FROM {{labelled_first_purchases}} c
    LEFT JOIN {{purchases}} e ON e.user_id = c.user_id AND e.product_id = c.product_id
        AND e.event_time > cutoff_time AND e.event_time <= cutoff_time + INTERVAL 30 DAY
    WHERE cutoff_time + INTERVAL 30 DAY <= TIMESTAMP '2025-07-01'
    GROUP BY ALL
)
SELECT product_id, date_trunc('month', cutoff_time)::DATE AS cohort_month, count(*) AS buyers,
    count(days) AS repeat_buyers, count(days) / count(*) AS repeat_rate,
    avg(days) AS mean_days_to_repeat
FROM buyers GROUP BY ALL
