SELECT entity_type, entity_id, unnest({{amount_aggregates}}),
    min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM (
    SELECT unnest(['user', 'product']) AS entity_type, unnest([user_id, product_id]) AS entity_id, *
    FROM {{usable_events}}
) e
GROUP BY entity_type, entity_id
