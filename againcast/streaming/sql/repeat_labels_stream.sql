WITH messages AS {{valid_messages}},
bought AS (
    SELECT *, min(event_time) OVER (PARTITION BY user_id, product_id) AS cutoff_time
    FROM messages WHERE event_type = 'purchase'
)
SELECT user_id, product_id, cutoff_time,
    min(event_time) FILTER (event_time > cutoff_time AND event_time <= cutoff_time + INTERVAL 30 DAY)
        AS repeat_time,
    CASE WHEN repeat_time IS NOT NULL THEN 'positive'
        WHEN cutoff_time + INTERVAL 30 DAY <= (SELECT max(received_at) FROM messages) THEN 'negative'
        ELSE 'pending' END AS label_state
FROM bought GROUP BY user_id, product_id, cutoff_time
