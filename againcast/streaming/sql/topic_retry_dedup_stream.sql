SELECT message_id, received_at, message_value
FROM topic_messages m
WHERE message_value IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM topic_messages earlier
    WHERE earlier.message_value = m.message_value
        AND (earlier.received_at, earlier.message_id) < (m.received_at, m.message_id)
        AND earlier.received_at >= m.received_at - INTERVAL 1 HOUR)
