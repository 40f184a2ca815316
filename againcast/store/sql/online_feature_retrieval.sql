SELECT request_id, user_id, row_id IS NOT NULL AS is_found, view_count, purchase_count, total_spend
FROM score_requests LEFT JOIN {{feature_view_materialize}} USING (user_id)
