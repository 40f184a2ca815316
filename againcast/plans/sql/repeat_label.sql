-- An expression: 1 if the pair of row c is bought within the 30 days after its cutoff_time.
EXISTS (
    SELECT 1 FROM {{purchases}} later
    WHERE later.user_id = c.user_id AND later.product_id = c.product_id
        AND later.event_time > c.cutoff_time AND later.event_time <= c.cutoff_time + INTERVAL 30 DAY
)::INT
