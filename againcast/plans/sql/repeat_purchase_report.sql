WITH pairs AS (
    SELECT user_id, product_id, count(*) AS n
    FROM shop_events
    WHERE event_type = 'purchase' AND user_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT count(*) AS purchased_pairs,
    count(*) FILTER (n > 1) AS repeat_pairs,
    coalesce(sum(n - 1), 0)::BIGINT AS repeat_purchases,
    100 * repeat_pairs / nullif(purchased_pairs, 0) AS repeat_pair_pct,
    count(DISTINCT user_id) AS purchasing_users,
    count(DISTINCT user_id) FILTER (n > 1) AS repeat_users,
    100 * repeat_users / nullif(purchasing_users, 0) AS repeat_user_pct
FROM pairs
