SELECT r.*, w.doc, w.numbers, (epoch_us(requested_at) - epoch_us(written_at)) / 1000000 AS age_seconds,
    CASE WHEN write_id IS NULL THEN 'never_written' WHEN age_seconds >= 3600 THEN 'expired'
        WHEN doc IS NULL THEN 'unreadable' ELSE 'hit' END AS outcome
FROM score_requests r
LEFT JOIN {{cache_payloads}} w
    ON cache_key = 'features:' || user_id || ':' || product_id AND written_at <= requested_at
WHERE user_id IS NOT NULL AND product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY written_at DESC, write_id DESC) = 1
