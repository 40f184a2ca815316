SELECT request_id, push_id, epoch_us(requested_at) - epoch_us(event_timestamp) AS age_micros,
    p.* EXCLUDE (user_id, push_id, event_timestamp, pushed_at)
FROM score_requests r
LEFT JOIN feature_pushes p ON p.user_id = r.user_id AND pushed_at <= requested_at
    AND event_timestamp BETWEEN requested_at - INTERVAL 1 DAY AND requested_at
WHERE r.user_id IS NOT NULL AND r.product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id
    ORDER BY event_timestamp DESC, pushed_at DESC, push_id DESC) = 1
