WITH cutoffs AS (
    SELECT *, cutoff_time AS as_of, {{repeat_label}} AS will_repurchase
    FROM (SELECT DISTINCT user_id, product_id, event_time AS cutoff_time FROM {{purchases}}) c
)
SELECT c.user_id, c.product_id, c.cutoff_time, unnest({{training_features}}), c.will_repurchase
FROM cutoffs c
LEFT JOIN {{usable_events}} e ON e.user_id = c.user_id AND e.event_time < c.cutoff_time
GROUP BY c.user_id, c.product_id, c.cutoff_time, c.will_repurchase
