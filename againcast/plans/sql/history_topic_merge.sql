SELECT *, 'history' AS origin FROM {{usable_events}}
UNION ALL
SELECT user_id, product_id, event_type, amount, event_time, 'topic'
FROM {{valid_messages}} ANTI JOIN {{usable_events}} USING (user_id, product_id, event_type, event_time)
