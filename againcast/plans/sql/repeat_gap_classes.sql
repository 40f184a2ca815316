WITH gaps AS (
    SELECT user_id,
        (epoch_us(event_time) - lag(epoch_us(event_time))
            OVER (PARTITION BY user_id, product_id ORDER BY event_time)) / 86400000000 AS days
    FROM {{purchases}}
)
SELECT CASE WHEN days = 0 THEN 'same_instant' WHEN days <= 7 THEN 'quick' WHEN days <= 30 THEN 'medium'
        WHEN days <= 90 THEN 'long' ELSE 'later' END AS gap_class,
    count(*) AS gap_count, count(DISTINCT user_id) AS user_count,
    avg(days) AS mean_days, median(days) AS median_days
FROM gaps WHERE days IS NOT NULL GROUP BY ALL
