SELECT user_id, product_id, event_type, sent_amount AS amount, event_time,
    max(received_at) OVER (PARTITION BY user_id) AS last_updated, max(received_at) OVER () AS now
FROM {{valid_messages}}
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY received_at DESC, message_id DESC) <= 1000
