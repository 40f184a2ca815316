-- An expression: the confidence of the column probability on the three-band scale.
CASE WHEN probability > 0.7::DOUBLE OR probability < 0.3::DOUBLE THEN 'high'
    WHEN probability BETWEEN 0.4::DOUBLE AND 0.6::DOUBLE THEN 'low' ELSE 'medium' END
