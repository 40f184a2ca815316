WITH ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM {{usable_scores}}
    WINDOW by_score AS (PARTITION BY model_version, fold_no ORDER BY probability)
), folds AS (
    SELECT model_version, fold_no, count(*) AS row_count,
        (avg(mid_rank) FILTER (will_repurchase = 1) - (sum(will_repurchase) + 1) / 2)
            / nullif(sum(1 - will_repurchase), 0) AS fold_auc
    FROM ranked GROUP BY model_version, fold_no
)
SELECT *, avg(fold_auc) OVER (PARTITION BY model_version) AS mean_auc,
    2 * stddev_pop(fold_auc) OVER (PARTITION BY model_version) AS auc_spread
FROM folds
