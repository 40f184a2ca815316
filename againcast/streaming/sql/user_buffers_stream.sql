WITH offered AS (
    SELECT *, unnest(['events', 'purchases', 'views']) AS buffer_name,
        unnest([event_type, 'purchase', 'view']) AS wanted_type, unnest([1000, 100, 500]) AS size
    FROM {{valid_messages}}
)
SELECT user_id, buffer_name,
    (row_number() OVER (PARTITION BY user_id, buffer_name
        ORDER BY received_at DESC, message_id DESC))::INT AS recency_no,
    message_id, product_id, event_time
FROM offered WHERE event_type = wanted_type
QUALIFY recency_no <= size
