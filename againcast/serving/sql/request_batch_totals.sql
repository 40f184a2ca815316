SELECT batch_id, count(*) AS requested,
    count(*) FILTER (is_accepted) AS accepted,
    count(*) FILTER (NOT is_accepted) AS rejected,
    count(DISTINCT (user_id, product_id)) FILTER (is_accepted) AS distinct_pairs,
    min(request_id) FILTER (NOT is_accepted) AS first_rejected_id
FROM (SELECT *, user_id IS NOT NULL AND product_id IS NOT NULL AS is_accepted FROM score_requests)
WHERE batch_id IS NOT NULL GROUP BY batch_id
