WITH inputs AS MATERIALIZED (
    SELECT request_id AS id, r.*, (SELECT max(model_version) FROM model_trees) AS model_version,
        if(f.events_count = 0, 'default', 'history') AS feature_source,
        if(f.events_count = 0, {{default_features}}, {{feature_map}}) AS features
    FROM score_requests r JOIN {{request_time_history_features}} f USING (request_id)
)
SELECT request_id, user_id, product_id, feature_source, probability, {{three_bands}} AS confidence,
    requested_at AS prediction_timestamp, model_version
FROM inputs JOIN {{forest_probabilities}} USING (id, model_version)
