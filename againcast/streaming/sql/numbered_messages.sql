SELECT * REPLACE (sent_amount AS amount), received_at AS as_of,
    row_number() OVER (PARTITION BY user_id ORDER BY received_at, message_id) AS arrival_no
FROM {{valid_messages}}
