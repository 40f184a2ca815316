WITH listed AS (
    SELECT row_id, will_repurchase,
        [events_count, amount_max, amount_mean, amount_min, amount_sum, total_spend,
            avg_transaction_amount, days_since_last_purchase, repeat_purchase_count, purchase_count,
            view_count, product_view_count, product_purchase_count, view_to_purchase_ratio] AS raw
    FROM training_rows WHERE will_repurchase IN (0, 1)
)
SELECT row_id, list_transform(raw, lambda x: if(isfinite(x), x, 0)) AS feature_values, will_repurchase,
    (14 - len(list_filter(raw, lambda x: isfinite(x))))::INT AS replaced_count
FROM listed
