WITH candidates AS (
    SELECT *, 'batch' AS origin, row_id AS source_id, feature_timestamp AS feature_time,
        created_timestamp AS written_at
    FROM user_feature_log
    UNION ALL BY NAME
    SELECT *, 'push' AS origin, push_id AS source_id, event_timestamp AS feature_time,
        pushed_at AS written_at
    FROM feature_pushes
)
SELECT user_id, origin, source_id, feature_time, total_spend, avg_transaction_amount, purchase_count,
    view_count, view_to_purchase_ratio, days_since_last_purchase
FROM candidates
WHERE user_id IS NOT NULL AND feature_time <= TIMESTAMP '2025-08-01'
QUALIFY row_number() OVER (PARTITION BY user_id
    ORDER BY feature_time DESC, origin = 'push' DESC, written_at DESC NULLS LAST, source_id DESC) = 1
