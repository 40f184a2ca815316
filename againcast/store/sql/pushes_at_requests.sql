SELECT r.request_id, p.*
FROM score_requests r
JOIN feature_pushes p ON p.user_id = r.user_id
    AND event_timestamp BETWEEN requested_at - INTERVAL 1 DAY AND requested_at
QUALIFY row_number() OVER (PARTITION BY request_id
    ORDER BY event_timestamp DESC, pushed_at DESC, push_id DESC) = 1
