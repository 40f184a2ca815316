WITH cells AS (
    SELECT unnest(['user_id', 'product_id', 'event_type']) AS column_name,
        coalesce(unnest([user_id, product_id, event_type]), 'nan') AS text_value
    FROM shop_events
)
SELECT column_name, text_value,
    row_number() OVER (PARTITION BY column_name ORDER BY text_value) - 1 AS code,
    count(*) AS row_count
FROM cells GROUP BY column_name, text_value
