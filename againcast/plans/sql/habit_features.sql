-- An aggregate: product variety, purchase rhythm and weekend share over events e.
struct_pack(
    distinct_products_viewed := count(DISTINCT e.product_id) FILTER (e.event_type = 'view'),
    distinct_products_purchased := count(DISTINCT e.product_id) FILTER (e.event_type = 'purchase'),
    avg_days_between_purchases := coalesce(
        (max(epoch_us(e.event_time)) FILTER (e.event_type = 'purchase')
            - min(epoch_us(e.event_time)) FILTER (e.event_type = 'purchase'))
        / 86400000000 / nullif(count(*) FILTER (e.event_type = 'purchase') - 1, 0), 0),
    weekend_purchase_ratio := count(*) FILTER (e.event_type = 'purchase' AND isodow(e.event_time) >= 6)
        / greatest(count(*) FILTER (e.event_type = 'purchase'), 1))
