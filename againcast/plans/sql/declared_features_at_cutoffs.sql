SELECT c.user_id, c.cutoff_time, unnest({{habit_features}})
FROM {{user_cutoffs}} c
JOIN {{usable_events}} e ON e.user_id = c.user_id AND e.event_time <= c.cutoff_time
GROUP BY c.user_id, c.cutoff_time
