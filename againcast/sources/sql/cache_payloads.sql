-- Every cache write with its payload as doc, if that is a JSON object, and the object's numbers.
WITH objects AS (
    SELECT *,
        CASE WHEN json_valid(payload) THEN
            CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
    FROM cache_writes
), members AS (
    SELECT write_id, doc, unnest(json_keys(doc)) AS member FROM objects
), numbers AS (
    SELECT write_id,
        map_from_entries(list((
            CASE member
                WHEN 'COUNT(events)' THEN 'events_count'
                WHEN 'MAX(events.amount)' THEN 'amount_max'
                WHEN 'MEAN(events.amount)' THEN 'amount_mean'
                WHEN 'MIN(events.amount)' THEN 'amount_min'
                WHEN 'SUM(events.amount)' THEN 'amount_sum'
                ELSE member END,
            json_extract_string(doc, '/' || member)::DOUBLE))) AS numbers
    FROM members
    WHERE json_type(doc, '/' || member) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    GROUP BY write_id
)
SELECT * FROM objects LEFT JOIN numbers USING (write_id)
