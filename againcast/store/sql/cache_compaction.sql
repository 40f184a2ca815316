WITH last_writes AS (
    FROM {{cache_payloads}}
    WHERE starts_with(cache_key, 'features:') AND written_at <= TIMESTAMP '2025-08-01'
    QUALIFY row_number() OVER (PARTITION BY cache_key ORDER BY written_at DESC, write_id DESC) = 1
)
SELECT cache_key, write_id, written_at + INTERVAL 3600 SECOND AS expires_at,
    CASE WHEN json_type(doc, '$.user_id') = 'VARCHAR' THEN doc ->> '$.user_id' END AS user_id,
    CASE WHEN json_type(doc, '$.product_id') = 'VARCHAR' THEN doc ->> '$.product_id' END AS product_id,
    numbers['events_count'] AS events_count,
    numbers['amount_max'] AS amount_max,
    numbers['amount_mean'] AS amount_mean,
    numbers['amount_min'] AS amount_min,
    numbers['amount_sum'] AS amount_sum,
    numbers['total_spend'] AS total_spend,
    numbers['avg_transaction_amount'] AS avg_transaction_amount,
    numbers['days_since_last_purchase'] AS days_since_last_purchase,
    numbers['repeat_purchase_count'] AS repeat_purchase_count,
    numbers['purchase_count'] AS purchase_count,
    numbers['view_count'] AS view_count,
    numbers['product_view_count'] AS product_view_count,
    numbers['product_purchase_count'] AS product_purchase_count,
    numbers['view_to_purchase_ratio'] AS view_to_purchase_ratio
FROM last_writes
WHERE doc IS NOT NULL AND written_at + INTERVAL 3600 SECOND > TIMESTAMP '2025-08-01'
