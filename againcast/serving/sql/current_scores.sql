SELECT * FROM served_predictions
WHERE probability BETWEEN 0 AND 1
    AND prediction_timestamp >= TIMESTAMP '2025-06-01' AND prediction_timestamp < TIMESTAMP '2025-07-01'
QUALIFY row_number() OVER (PARTITION BY user_id, product_id
    ORDER BY prediction_timestamp DESC, prediction_id DESC) = 1
