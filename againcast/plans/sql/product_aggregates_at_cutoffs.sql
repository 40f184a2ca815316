SELECT c.user_id, c.product_id, c.cutoff_time, unnest({{amount_aggregates}}),
    count(DISTINCT e.user_id) FILTER (e.event_type = 'purchase') AS buyer_count
FROM {{labelled_first_purchases}} c
JOIN {{usable_events}} e ON e.product_id = c.product_id AND e.event_time <= c.cutoff_time
GROUP BY c.user_id, c.product_id, c.cutoff_time
