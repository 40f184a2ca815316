WITH names AS (
    SELECT unnest(['events_count', 'purchase_count', 'view_count', 'amount_sum', 'amount_mean',
        'amount_min', 'amount_max']) AS feature_name
), training AS (
    UNPIVOT (SELECT user_id, product_id, COLUMNS('_count$|^amount_')::DOUBLE FROM {{training_set_build}})
    ON COLUMNS('_count$|^amount_') INTO NAME feature_name VALUE trained
), serving AS (
    UNPIVOT (
        SELECT user_id, product_id, COLUMNS('_count$|^amount_')::DOUBLE
        FROM {{training_set_trailing_window}})
    ON COLUMNS('_count$|^amount_') INTO NAME feature_name VALUE served
)
SELECT feature_name, count(trained) AS examples,
    count(*) FILTER (abs(trained - served) > 0.000001) AS differing_examples,
    avg(trained) AS training_mean, avg(served) AS serving_mean,
    avg(abs(trained - served)) AS mean_abs_difference
FROM names
LEFT JOIN (FROM training JOIN serving USING (user_id, product_id, feature_name)) USING (feature_name)
GROUP BY feature_name
