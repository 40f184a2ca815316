WITH unfolded AS (
    SELECT write_id, numbers, unnest((SELECT list(m) FROM model_versions m), recursive := true)
    FROM {{cache_payloads}} WHERE starts_with(cache_key, 'features:') AND doc IS NOT NULL
)
SELECT write_id, model_version,
    list_transform(feature_names, lambda name: coalesce(numbers[name], 0)) AS feature_values,
    len(list_filter(feature_names, lambda name: numbers[name] IS NULL))::INT AS missing_count
FROM unfolded
