SELECT request_id, r.user_id, total_spend, purchase_count,
    -- To pandas, NaN is as missing as null.
    if(NOT isnan(total_spend), total_spend, 0)
        + if(event_type = 'purchase' AND current_amount > 0, current_amount, 0) AS projected_spend,
    coalesce(purchase_count, 0) + if(event_type = 'purchase' AND current_amount > 0, 1, 0)
        AS projected_purchase_count
FROM score_requests r LEFT JOIN {{pushes_at_requests}} USING (request_id)
