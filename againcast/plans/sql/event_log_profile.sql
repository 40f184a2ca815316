SELECT count(*) AS total_events,
    count(*) FILTER (event_type = 'view') AS view_events,
    count(*) FILTER (event_type = 'purchase') AS purchase_events,
    min(event_time) AS first_event_time,
    max(event_time) AS last_event_time,
    coalesce(sum(amount) FILTER (event_type = 'purchase'), 0)::DECIMAL(28, 2) AS total_revenue,
    count(DISTINCT user_id) AS distinct_users,
    count(DISTINCT product_id) AS distinct_products
FROM shop_events
