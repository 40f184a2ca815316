SELECT user_id, push_id, event_timestamp, event_timestamp + INTERVAL 1 DAY AS expires_at,
    * EXCLUDE (user_id, push_id, event_timestamp, pushed_at)
FROM feature_pushes
WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id
    ORDER BY event_timestamp DESC, pushed_at DESC, push_id DESC) = 1
