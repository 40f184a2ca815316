WITH pairs AS {{labelled_first_purchases}},
users AS (
    SELECT user_id, count(*) AS pair_count, count(DISTINCT cutoff_time) AS cutoff_count,
        sum(will_repurchase)::BIGINT AS positive_count
    FROM pairs GROUP BY user_id
)
SELECT user_id, pair_count, cutoff_count, positive_count,
    (cutoff_count * sum(pair_count))::DECIMAL(38, 0) AS joined_rows,
    (cutoff_count * sum(pair_count - 1))::DECIMAL(38, 0) AS wrong_product_rows,
    (cutoff_count * sum(if(will_repurchase = 1, pair_count - positive_count, positive_count))
        )::DECIMAL(38, 0) AS wrong_label_rows
FROM users JOIN pairs USING (user_id)
GROUP BY user_id, pair_count, cutoff_count, positive_count
