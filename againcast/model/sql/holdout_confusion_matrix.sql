SELECT model_version, actual, predicted,
    count(*) FILTER (will_repurchase = actual AND decision = predicted) AS row_count
FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted FROM {{usable_scores}})
GROUP BY model_version, actual, predicted
