SELECT c.request_id, c.user_id, c.product_id, unnest({{training_features}})
FROM (SELECT *, requested_at AS as_of FROM score_requests) c
LEFT JOIN {{usable_events}} e ON e.user_id = c.user_id AND e.event_time <= c.as_of
WHERE c.user_id IS NOT NULL AND c.product_id IS NOT NULL
GROUP BY c.request_id, c.user_id, c.product_id
