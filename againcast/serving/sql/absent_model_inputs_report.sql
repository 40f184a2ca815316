WITH asked AS {{cache_at_requests}}, inputs AS (
    SELECT DISTINCT model_version, feature_name,
        feature_name IN ('events_count', 'amount_max', 'amount_mean', 'amount_min', 'amount_sum',
            'total_spend', 'avg_transaction_amount', 'days_since_last_purchase', 'repeat_purchase_count',
            'purchase_count', 'view_count', 'product_view_count', 'product_purchase_count',
            'view_to_purchase_ratio') AS has_default,
        '/' || CASE feature_name
            WHEN 'events_count' THEN 'COUNT(events)'
            WHEN 'amount_max' THEN 'MAX(events.amount)'
            WHEN 'amount_mean' THEN 'MEAN(events.amount)'
            WHEN 'amount_min' THEN 'MIN(events.amount)'
            WHEN 'amount_sum' THEN 'SUM(events.amount)'
            ELSE feature_name END AS member
    FROM (SELECT model_version, unnest(feature_names) AS feature_name FROM model_versions)
    WHERE feature_name IS NOT NULL
), viewed AS (
    SELECT request_id, to_json(struct_pack(*COLUMNS(
        * EXCLUDE (request_id, row_id, user_id, feature_timestamp, created_timestamp)))) AS doc
    FROM {{view_rows_at_requests}}
), given AS (
    SELECT 'cache' AS store_name, request_id, CASE WHEN outcome = 'hit' THEN doc END AS doc FROM asked
    UNION ALL
    SELECT 'view', request_id, viewed.doc::VARCHAR FROM asked LEFT JOIN viewed USING (request_id)
), wanted AS (
    SELECT *, CASE store_name WHEN 'cache' THEN member ELSE '/' || feature_name END AS path
    FROM (SELECT *, unnest(['cache', 'view']) AS store_name FROM inputs)
)
SELECT model_version, store_name, feature_name, count(request_id) AS requests,
    count(request_id) FILTER (CASE WHEN doc IS NULL THEN NOT has_default ELSE NOT json_exists(doc, path) END)
        AS absent_count,
    count(*) FILTER (json_exists(doc, path) AND NOT (json_type(doc, path) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        AND isfinite(try_cast(json_extract_string(doc, path) AS DOUBLE)))) AS unusable_count,
    (absent_count + unusable_count) / nullif(requests, 0) AS zero_filled_share
FROM wanted LEFT JOIN given USING (store_name)
GROUP BY model_version, store_name, feature_name
