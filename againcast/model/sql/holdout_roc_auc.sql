-- The Mann-Whitney form: the positives' mid-ranks, less what they would be if all ranked lowest.
WITH ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM {{usable_scores}}
    WINDOW by_score AS (PARTITION BY model_version ORDER BY probability)
)
SELECT model_version,
    count(*) FILTER (will_repurchase = 1) AS positives,
    count(*) FILTER (will_repurchase = 0) AS negatives,
    (avg(mid_rank) FILTER (will_repurchase = 1) - (positives + 1) / 2) / nullif(negatives, 0) AS auc
FROM ranked GROUP BY model_version
