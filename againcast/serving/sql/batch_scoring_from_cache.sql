WITH inputs AS MATERIALIZED (
    SELECT request_id AS id, *, (SELECT max(model_version) FROM model_trees) AS model_version,
        if(outcome = 'hit', numbers,
            map_concat({{default_features}}, MAP {'days_since_last_purchase': 5::DOUBLE})) AS features
    FROM {{cache_at_requests}}
)
SELECT request_id, user_id, product_id, if(outcome = 'hit', 'cache', 'default') AS feature_source,
    probability, replace({{three_bands}}, 'low', 'medium') AS confidence,
    requested_at AS prediction_timestamp, model_version
FROM inputs JOIN {{forest_probabilities}} USING (id, model_version)
