-- NaN is tested by name because Parquet statistics ignore it and can make the range test vanish.
SELECT *, (probability > 0.5)::INT AS decision
FROM holdout_scores
WHERE will_repurchase IN (0, 1) AND probability BETWEEN 0 AND 1 AND NOT isnan(probability)
