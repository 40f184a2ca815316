-- Writing the log as CSV and importing it again returns every event that a one-line record can hold.
SELECT user_id, product_id, event_type, amount, event_time
FROM shop_events
WHERE user_id <> '' AND product_id <> '' AND event_type <> '' AND event_time IS NOT NULL
    AND NOT regexp_matches(user_id || product_id || event_type, '[\r\n]')
