SELECT event_time::DATE AS event_date, count(*) AS total_events,
    count(*) FILTER (event_type = 'view') AS view_events,
    count(*) FILTER (event_type = 'purchase') AS purchase_events,
    coalesce(sum(amount) FILTER (event_type = 'purchase'), 0)::DECIMAL(28, 2) AS revenue,
    max(received_at) AS last_received_at
FROM {{valid_messages}} GROUP BY ALL
