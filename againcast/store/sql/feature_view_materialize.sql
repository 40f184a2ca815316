SELECT user_id, * EXCLUDE (user_id)
FROM user_feature_log
WHERE user_id IS NOT NULL
    AND feature_timestamp BETWEEN TIMESTAMP '2025-07-02' AND TIMESTAMP '2025-08-01'
QUALIFY row_number() OVER (PARTITION BY user_id
    ORDER BY feature_timestamp DESC, created_timestamp DESC NULLS LAST, row_id DESC) = 1
