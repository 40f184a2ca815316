SELECT model_version, coalesce(model_type, 'Unknown') AS model_type,
    coalesce(len(feature_names), 0)::INT AS n_features,
    coalesce(feature_names[1:10], []) AS first_features,
    count(DISTINCT prediction_id) AS predictions,
    min(prediction_timestamp) AS first_served_at, max(prediction_timestamp) AS last_served_at
FROM model_versions FULL JOIN served_predictions USING (model_version)
GROUP BY ALL
