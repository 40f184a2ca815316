WITH classes AS (
    SELECT model_version, class::VARCHAR AS report_line,
        coalesce(avg((will_repurchase = class)::INT) FILTER (decision = class), 0) AS precision_score,
        coalesce(avg((decision = class)::INT) FILTER (will_repurchase = class), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0)
            AS f1_score,
        count(*) FILTER (will_repurchase = class) AS support,
        avg((decision = will_repurchase)::INT) AS accuracy
    FROM (SELECT *, unnest([0, 1]) AS class FROM {{usable_scores}})
    GROUP BY model_version, class
)
SELECT * FROM classes
UNION ALL
SELECT model_version, 'macro_avg', avg(precision_score), avg(recall_score), avg(f1_score),
    sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_version
UNION ALL
SELECT model_version, 'weighted_avg', sum(precision_score * support) / sum(support),
    sum(recall_score * support) / sum(support), sum(f1_score * support) / sum(support),
    sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_version
