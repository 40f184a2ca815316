WITH settled AS (
    SELECT *, {{repeat_label}} AS outcome
    FROM (SELECT DISTINCT *, prediction_timestamp AS cutoff_time FROM served_predictions) c
    WHERE probability BETWEEN 0 AND 1 AND cutoff_time + INTERVAL 30 DAY <= TIMESTAMP '2025-07-01'
)
SELECT model_version, {{three_bands}} AS confidence, count(*) AS predictions,
    sum(outcome)::BIGINT AS repurchases, avg(probability) AS mean_probability,
    avg(outcome) AS observed_rate, avg(((probability > 0.5) = (outcome = 1))::INT) AS accuracy
FROM settled GROUP BY ALL
