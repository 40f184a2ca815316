SELECT *, {{repeat_label}} AS will_repurchase
FROM (SELECT user_id, product_id, min(event_time) AS cutoff_time FROM {{purchases}} GROUP BY ALL) c
