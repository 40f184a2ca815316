SELECT c.*, v.* EXCLUDE (user_id, feature_timestamp, created_timestamp)
FROM {{labelled_first_purchases}} c
LEFT JOIN user_feature_log v ON v.user_id = c.user_id
    AND feature_timestamp BETWEEN cutoff_time - INTERVAL 30 DAY AND cutoff_time
    AND coalesce(created_timestamp, feature_timestamp) <= cutoff_time
QUALIFY row_number() OVER (PARTITION BY c.user_id, product_id
    ORDER BY feature_timestamp DESC, created_timestamp DESC NULLS LAST, row_id DESC) = 1
