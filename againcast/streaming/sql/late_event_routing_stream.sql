SELECT message_id, user_id, event_time, epoch_us(received_at) - epoch_us(event_time) AS delay_micros,
    CASE WHEN delay_micros > 3600000000 THEN 'late' WHEN delay_micros < 0 THEN 'ahead'
        ELSE 'on_time' END AS route,
    coalesce(max(event_time) OVER (PARTITION BY user_id ORDER BY received_at, message_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > event_time, false) AS is_out_of_order
FROM {{valid_messages}}
