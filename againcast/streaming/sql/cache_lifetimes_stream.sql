WITH marked AS (
    SELECT user_id, received_at, max(received_at) OVER () AS now,
        coalesce(received_at >= lag(received_at) OVER (PARTITION BY user_id ORDER BY received_at)
            + INTERVAL 3600 SECOND, true) AS starts_period
    FROM {{valid_messages}}
), numbered AS (
    SELECT *, sum(starts_period::INT) OVER (PARTITION BY user_id ORDER BY received_at) AS period
    FROM marked
)
SELECT user_id, min(received_at) AS live_from, max(received_at) + INTERVAL 3600 SECOND AS expires_at,
    count(*) AS refreshes, expires_at > max(now) AS is_live
FROM numbered GROUP BY user_id, period
