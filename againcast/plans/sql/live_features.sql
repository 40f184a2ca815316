-- An aggregate: the 14 live features over events e, for the product and as_of of row c.
struct_pack(
    events_count := count(e.event_time),
    amount_max := coalesce(max(e.amount) FILTER (e.event_type = 'purchase' AND e.amount > 0), 0)::DOUBLE,
    amount_mean := coalesce(avg(e.amount) FILTER (e.event_type = 'purchase' AND e.amount > 0), 0),
    amount_min := coalesce(min(e.amount) FILTER (e.event_type = 'purchase' AND e.amount > 0), 0)::DOUBLE,
    amount_sum := coalesce(sum(e.amount) FILTER (e.event_type = 'purchase' AND e.amount > 0), 0)::DOUBLE,
    total_spend := coalesce(sum(e.amount) FILTER (e.event_type = 'purchase' AND e.amount > 0), 0)::DOUBLE,
    avg_transaction_amount :=
        coalesce(avg(e.amount) FILTER (e.event_type = 'purchase' AND e.amount > 0), 0),
    days_since_last_purchase := coalesce(floor(
        min(epoch_us(c.as_of) - epoch_us(e.event_time)) FILTER (e.event_type = 'purchase')
            / 86400000000), -1)::BIGINT,
    repeat_purchase_count := greatest(
        count(*) FILTER (e.event_type = 'purchase' AND e.product_id = c.product_id) - 1, 0),
    purchase_count := count(*) FILTER (e.event_type = 'purchase'),
    view_count := count(*) FILTER (e.event_type = 'view'),
    product_view_count := count(*) FILTER (e.event_type = 'view' AND e.product_id = c.product_id),
    product_purchase_count :=
        count(*) FILTER (e.event_type = 'purchase' AND e.product_id = c.product_id),
    view_to_purchase_ratio := count(*) FILTER (e.event_type = 'view')
        / greatest(count(*) FILTER (e.event_type = 'purchase'), 1))
