SELECT row_id, user_id,
    TIMESTAMP '2025-08-01' AS feature_timestamp, TIMESTAMP '2025-08-01' AS created_timestamp,
    events_count, amount_max, amount_mean, amount_min, amount_sum, total_spend, avg_transaction_amount,
    days_since_last_purchase::DOUBLE AS days_since_last_purchase,
    purchase_count, view_count, view_to_purchase_ratio
FROM training_rows
