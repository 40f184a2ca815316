WITH winners AS (
    SELECT user_id, feature_timestamp AS valid_from,
        first(row_id ORDER BY created_timestamp DESC NULLS LAST, row_id DESC) AS row_id,
        count(*) - 1 AS superseded_count,
        lead(feature_timestamp) OVER (PARTITION BY user_id ORDER BY feature_timestamp) AS next_from
    FROM user_feature_log
    WHERE user_id IS NOT NULL AND feature_timestamp IS NOT NULL
    GROUP BY user_id, feature_timestamp
)
SELECT user_id, valid_from,
    if(next_from <= valid_from + INTERVAL 30 DAY, next_from, valid_from + INTERVAL 30 DAY) AS valid_to,
    if(next_from <= valid_from + INTERVAL 30 DAY, 'replaced', 'expired') AS end_reason,
    row_id, superseded_count
FROM winners
