SELECT user_id, if(v.row_id IS NULL, 'default', 'view') AS feature_source,
    if(v.row_id IS NULL, {{default_features}}, {{view_features}}) AS features
FROM (SELECT DISTINCT user_id FROM score_requests WHERE user_id IS NOT NULL)
LEFT JOIN {{feature_view_materialize}} v USING (user_id)
