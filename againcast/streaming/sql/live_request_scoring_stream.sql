WITH messages AS {{numbered_messages}},
asked AS (
    SELECT request_id, r.user_id, r.product_id, requested_at,
        max(arrival_no) AS arrival_no, max(received_at) AS as_of
    FROM score_requests r LEFT JOIN messages m ON m.user_id = r.user_id AND received_at <= requested_at
    WHERE r.user_id IS NOT NULL AND r.product_id IS NOT NULL
    GROUP BY ALL
), cached AS (
    SELECT request_id, {{live_features}} AS f
    FROM asked c
    SEMI JOIN messages b ON b.user_id = c.user_id AND b.product_id = c.product_id
        AND b.arrival_no BETWEEN c.arrival_no - 999 AND c.arrival_no
    LEFT JOIN messages e ON e.user_id = c.user_id AND e.event_time >= c.as_of - INTERVAL 30 DAY
        AND e.arrival_no BETWEEN c.arrival_no - 999 AND c.arrival_no
    WHERE requested_at < c.as_of + INTERVAL 3600 SECOND
    GROUP BY request_id
), inputs AS MATERIALIZED (
    SELECT request_id AS id, asked.*, (SELECT max(model_version) FROM model_trees) AS model_version,
        if(f IS NULL, 'default', 'cache') AS feature_source,
        if(f IS NULL, map_concat({{default_features}}, MAP {'days_since_last_purchase': 5::DOUBLE}),
            {{feature_map}}) AS features
    FROM asked LEFT JOIN cached USING (request_id)
)
SELECT request_id, user_id, product_id, feature_source, probability,
    replace({{three_bands}}, 'low', 'medium') AS confidence,
    requested_at AS prediction_timestamp, model_version
FROM inputs JOIN {{forest_probabilities}} USING (id, model_version)
