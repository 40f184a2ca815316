SELECT user_id, product_id, event_type, event_time,
    day(event_time)::INT AS event_day,
    month(event_time)::INT AS event_month,
    (isodow(event_time) - 1)::INT AS event_weekday
FROM shop_events
