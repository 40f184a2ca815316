WITH split AS (
    SELECT line_id,
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS f
    FROM event_csv_lines
    WHERE line_text NOT IN ('', 'user_id,product_id,event_type,amount,timestamp')
), typed AS (
    SELECT line_id, f,
        CASE WHEN regexp_full_match(f[4], '[+-]?(\d+(\.\d*)?|\.\d+)')
            THEN try_cast(f[4] AS DECIMAL(18, 2)) END AS amount,
        {{iso_instant}} AS event_time,
        CASE WHEN len(f) <> 5 THEN 'field_count'
            WHEN '' IN (f[1], f[2], f[3]) THEN 'missing_field'
            WHEN f[4] <> '' AND amount IS NULL THEN 'bad_amount'
            WHEN event_time IS NULL THEN 'bad_timestamp' END AS reject_reason
    FROM (SELECT *, f[5] AS time_text FROM split)
)
SELECT line_id, f[1] AS user_id, f[2] AS product_id, f[3] AS event_type, amount, event_time,
    reject_reason
FROM typed WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT line_id, reject_reason FROM typed WHERE reject_reason IS NOT NULL
