WITH messages AS {{numbered_messages}}
SELECT c.message_id, c.user_id, c.product_id, unnest({{live_features}})
FROM messages c
LEFT JOIN messages e ON e.user_id = c.user_id AND e.arrival_no BETWEEN c.arrival_no - 999 AND c.arrival_no
    AND e.event_time >= c.as_of - INTERVAL 30 DAY
GROUP BY c.message_id, c.user_id, c.product_id
