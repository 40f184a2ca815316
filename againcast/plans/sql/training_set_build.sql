SELECT c.user_id, c.product_id, c.cutoff_time, unnest({{training_features}}), c.will_repurchase
FROM (SELECT *, cutoff_time AS as_of FROM {{labelled_first_purchases}}) c
JOIN {{usable_events}} e ON e.user_id = c.user_id AND e.event_time <= c.cutoff_time
GROUP BY c.user_id, c.product_id, c.cutoff_time, c.will_repurchase
