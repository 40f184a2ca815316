SELECT user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY probability DESC, product_id))::INT AS offer_rank,
    product_id, probability, prediction_id
FROM {{current_scores}} WHERE probability > 0.7::DOUBLE
QUALIFY offer_rank <= 3
