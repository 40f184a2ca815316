-- An expression: the UTC instant of the column time_text, or null unless it is an ISO timestamp.
CASE WHEN regexp_full_match(time_text,
        '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
THEN try_cast(regexp_replace(time_text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
    - to_minutes(CASE time_text[-6] WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END
        * coalesce(60 * try_cast(time_text[-5:-4] AS INT) + try_cast(time_text[-2:] AS INT), 0))
END
