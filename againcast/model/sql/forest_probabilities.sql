-- For each row of inputs (id, model_version, features as a map), its model's mean leaf share.
WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true)
    FROM model_trees
), cells AS MATERIALIZED (
    SELECT id, model_version, unnest(map_keys(features)) AS feature_name,
        unnest(map_values(features)) AS value
    FROM inputs
), descent AS (
    SELECT id, model_version, tree_id, 0 AS node FROM inputs JOIN model_trees USING (model_version)
    UNION ALL
    SELECT id, model_version, tree_id,
        if(if(isfinite(value), value, 0) <= threshold, left_child, right_child)
    FROM descent JOIN nodes USING (tree_id, node) LEFT JOIN cells USING (id, model_version, feature_name)
    WHERE feature_name IS NOT NULL
)
SELECT id, model_version, sum(positive_share) / count(positive_share) AS probability
FROM descent JOIN nodes USING (tree_id, node) GROUP BY id, model_version
