SELECT DISTINCT user_id, min(event_time) AS cutoff_time FROM {{purchases}} GROUP BY user_id, product_id
