WITH inputs AS MATERIALIZED (
    SELECT request_id AS id, r.*, (SELECT max(model_version) FROM model_trees) AS model_version,
        if(v.row_id IS NULL, 'default', 'view') AS feature_source,
        if(v.row_id IS NULL, {{default_features}}, {{view_features}}) AS features
    FROM score_requests r LEFT JOIN {{view_rows_at_requests}} v USING (request_id)
    WHERE r.user_id IS NOT NULL AND r.product_id IS NOT NULL
)
SELECT request_id, user_id, product_id, feature_source, probability, {{three_bands}} AS confidence,
    requested_at AS prediction_timestamp, model_version
FROM inputs JOIN {{forest_probabilities}} USING (id, model_version)
