WITH objects AS (
    SELECT message_id, received_at,
        CASE WHEN json_valid(message_value) THEN
            CASE WHEN json_type(message_value) = 'OBJECT' THEN message_value END END AS doc
    FROM topic_messages
), members AS (
    SELECT message_id, received_at, doc IS NOT NULL AS is_object,
        CASE WHEN json_type(doc, '$.user_id') = 'VARCHAR' THEN doc ->> '$.user_id' END AS user_id,
        CASE WHEN json_type(doc, '$.product_id') = 'VARCHAR' THEN doc ->> '$.product_id' END AS product_id,
        CASE WHEN json_type(doc, '$.event_type') = 'VARCHAR' THEN doc ->> '$.event_type' END AS event_type,
        CASE WHEN json_type(doc, '$.session_id') = 'VARCHAR' THEN doc ->> '$.session_id' END AS session_id,
        CASE WHEN json_type(doc, '$.timestamp') = 'VARCHAR' THEN doc ->> '$.timestamp' END AS time_text,
        CASE WHEN json_type(doc, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN doc ->> '$.amount' ELSE '0' END AS amount_text
    FROM objects
)
SELECT message_id, received_at, user_id, product_id, event_type, session_id,
    try_cast(amount_text AS DECIMAL(18, 2)) AS amount,
    amount_text::DOUBLE AS sent_amount,
    {{iso_instant}} AS event_time,
    CASE WHEN NOT is_object THEN 'not_object'
        WHEN user_id IS NULL OR product_id IS NULL OR event_type IS NULL THEN 'missing_field'
        WHEN event_time IS NULL THEN 'bad_timestamp' END AS reject_reason
FROM members
