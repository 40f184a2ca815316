WITH RECURSIVE bought AS {{purchases}},
windows AS (
    SELECT user_id, product_id, 1 AS window_no, min(event_time) AS cutoff_time
    FROM bought GROUP BY user_id, product_id
    UNION ALL
    SELECT user_id, product_id, window_no + 1, min(event_time)
    FROM windows JOIN bought USING (user_id, product_id)
    WHERE event_time > cutoff_time + INTERVAL 30 DAY
    GROUP BY user_id, product_id, window_no
)
SELECT user_id, product_id, window_no, cutoff_time, count(*) AS purchases_in_window,
    bool_or(event_time > cutoff_time)::INT AS will_repurchase
FROM windows JOIN bought USING (user_id, product_id)
WHERE event_time BETWEEN cutoff_time AND cutoff_time + INTERVAL 30 DAY
GROUP BY ALL
