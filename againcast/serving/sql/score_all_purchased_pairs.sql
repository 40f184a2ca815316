WITH pairs AS (
    SELECT c.user_id, c.product_id, {{training_features}} AS f
    FROM (
        SELECT DISTINCT user_id, product_id, TIMESTAMP '2025-07-01' AS as_of
        FROM {{purchases}} WHERE event_time <= TIMESTAMP '2025-07-01'
    ) c
    JOIN {{usable_events}} e ON e.user_id = c.user_id AND e.event_time <= c.as_of
    GROUP BY c.user_id, c.product_id
), inputs AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY user_id, product_id) AS id, user_id, product_id,
        (SELECT max(model_version) FROM model_trees) AS model_version, {{feature_map}} AS features
    FROM pairs
)
SELECT user_id, product_id, probability, model_version
FROM inputs JOIN {{forest_probabilities}} USING (id, model_version)
