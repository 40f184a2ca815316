SELECT r.request_id, v.*
FROM score_requests r
JOIN user_feature_log v ON v.user_id = r.user_id
    AND feature_timestamp BETWEEN requested_at - INTERVAL 30 DAY AND requested_at
QUALIFY row_number() OVER (PARTITION BY request_id
    ORDER BY feature_timestamp DESC, created_timestamp DESC NULLS LAST, row_id DESC) = 1
