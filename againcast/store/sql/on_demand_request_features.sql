SELECT request_id, r.user_id, avg_transaction_amount,
    current_amount / if(avg_transaction_amount = 0, 1, avg_transaction_amount) AS amount_vs_avg_ratio,
    coalesce(event_type = 'purchase', false)::INT AS is_purchase_event
FROM score_requests r LEFT JOIN {{pushes_at_requests}} USING (request_id)
