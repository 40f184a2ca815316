SELECT request_id, v.row_id, v.feature_timestamp, v.events_count, v.amount_mean, v.total_spend,
    p.push_id, p.event_timestamp, p.purchase_count, p.view_count
FROM score_requests
LEFT JOIN {{view_rows_at_requests}} v USING (request_id)
LEFT JOIN {{pushes_at_requests}} p USING (request_id)
