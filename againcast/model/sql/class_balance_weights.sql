SELECT will_repurchase, count(*) AS row_count,
    count(*) / sum(count(*)) OVER () AS row_share,
    sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS class_weight
FROM training_rows WHERE will_repurchase IN (0, 1) GROUP BY will_repurchase
