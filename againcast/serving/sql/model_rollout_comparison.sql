WITH inputs AS MATERIALIZED (
    SELECT row_id AS id, {{feature_map}} AS features,
        unnest((SELECT list(DISTINCT model_version ORDER BY model_version DESC)[1:2] FROM model_trees))
            AS model_version
    FROM training_rows f
), scores AS MATERIALIZED (
    SELECT *, {{three_bands}} AS band FROM {{forest_probabilities}}
)
SELECT o.band AS old_band, n.band AS new_band, count(*) AS row_count,
    count(*) FILTER ((o.probability > 0.5) <> (n.probability > 0.5)) AS flipped_count,
    avg(o.probability) AS old_mean, avg(n.probability) AS new_mean,
    avg(abs(n.probability - o.probability)) AS mean_abs_difference
FROM scores o JOIN scores n ON n.id = o.id AND n.model_version > o.model_version
GROUP BY o.band, n.band
