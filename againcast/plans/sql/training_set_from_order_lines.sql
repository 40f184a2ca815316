WITH bought AS (
    SELECT o_custkey AS user_id, l_partkey AS product_id, o_orderdate AS event_time,
        CASE WHEN isfinite(l_extendedprice * (1 - l_discount))
            THEN l_extendedprice * (1 - l_discount) END AS amount
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
    WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL AND o_orderdate IS NOT NULL
), cutoffs AS (
    SELECT user_id, product_id, min(event_time) AS cutoff_time FROM bought GROUP BY ALL
)
SELECT user_id, c.product_id, cutoff_time,
    count(*) FILTER (event_time <= cutoff_time) AS purchase_count,
    count(*) FILTER (event_time <= cutoff_time AND e.product_id = c.product_id) AS product_purchase_count,
    coalesce(sum(amount) FILTER (event_time <= cutoff_time), 0) AS total_spend,
    coalesce(avg(amount) FILTER (event_time <= cutoff_time), 0) AS avg_transaction_amount,
    coalesce(min(amount) FILTER (event_time <= cutoff_time), 0) AS amount_min,
    coalesce(max(amount) FILTER (event_time <= cutoff_time), 0) AS amount_max,
    bool_or(e.product_id = c.product_id AND event_time > cutoff_time
        AND event_time <= cutoff_time + INTERVAL 30 DAY)::INT AS will_repurchase
FROM cutoffs c JOIN bought e USING (user_id)
GROUP BY user_id, c.product_id, cutoff_time
