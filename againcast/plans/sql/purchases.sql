SELECT * FROM {{usable_events}} WHERE event_type = 'purchase'
