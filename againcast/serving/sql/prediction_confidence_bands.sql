SELECT DISTINCT prediction_id, probability,
    CASE WHEN probability BETWEEN 0 AND 1 THEN {{three_bands}} END AS three_band,
    replace(three_band, 'low', 'medium') AS two_band
FROM served_predictions
