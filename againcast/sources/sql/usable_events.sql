SELECT * FROM shop_events
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
