WITH decoded AS {{decoded_messages}}
SELECT message_id, user_id, product_id, event_type, amount, event_time, session_id, reject_reason
FROM decoded WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT message_id, reject_reason FROM decoded WHERE reject_reason IS NOT NULL
