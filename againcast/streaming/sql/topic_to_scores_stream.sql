WITH inputs AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY user_id, product_id) AS id, user_id, product_id, last_updated,
        (SELECT max(model_version) FROM model_trees) AS model_version, {{feature_map}} AS features
    FROM {{realtime_features_stream}} f
    SEMI JOIN (FROM {{buffered_messages}} WHERE event_type = 'purchase') USING (user_id, product_id)
)
SELECT user_id, product_id, last_updated, probability, model_version
FROM inputs JOIN {{forest_probabilities}} USING (id, model_version)
