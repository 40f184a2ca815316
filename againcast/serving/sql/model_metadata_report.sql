WITH models AS (
    SELECT *, model_version AS time_text,
        CASE WHEN json_valid(model_params) THEN
            CASE WHEN json_type(model_params) = 'OBJECT' THEN model_params END END AS doc
    FROM (SELECT *, true AS is_described FROM model_versions)
    FULL JOIN (SELECT model_version, count(*) AS trees FROM model_trees GROUP BY ALL) USING (model_version)
), settings AS (
    SELECT *, list_transform(['n_estimators', 'max_depth', 'min_samples_split', 'min_samples_leaf'],
        lambda name: CASE WHEN json_type(doc, '/' || name) IN ('BIGINT', 'UBIGINT')
            THEN try_cast(json_extract_string(doc, '/' || name) AS INT) END) AS integers
    FROM models
)
SELECT model_version,
    CASE WHEN is_described IS NULL THEN 'metadata_not_found'
        WHEN trees IS NULL THEN 'model_not_found' ELSE 'ok' END AS status,
    model_version IS NOT DISTINCT FROM (SELECT max(model_version) FROM model_trees) AS is_current,
    coalesce(trees, 0) AS tree_count, coalesce(model_type, 'Unknown') AS model_type,
    len(coalesce(feature_names, []))::INT AS n_features, coalesce(feature_names, []) AS feature_names,
    {{iso_instant}} AS training_date, model_params,
    integers[1] AS n_estimators, integers[2] AS max_depth,
    integers[3] AS min_samples_split, integers[4] AS min_samples_leaf,
    CASE WHEN json_type(doc, '$.class_weight') = 'VARCHAR' THEN doc ->> '$.class_weight' END AS class_weight
FROM settings
