WITH sized AS (
    SELECT user_id,
        count(*) OVER (PARTITION BY product_id) AS size,
        coalesce(avg(amount) OVER (PARTITION BY product_id), 0) AS level
    FROM {{usable_events}} WHERE event_time < TIMESTAMP '2025-07-01'
)
SELECT user_id, count(*) AS events_count,
    avg(size) AS product_size_mean, min(size) AS product_size_min, max(size) AS product_size_max,
    avg(level) AS product_level_mean, min(level) AS product_level_min, max(level) AS product_level_max
FROM sized GROUP BY user_id
