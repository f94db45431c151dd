-- The distinct valid deliveries.
SELECT
    delivery_id,
    doc ->> 'sheet_id' AS sheet_id,
    try_cast(regexp_extract(doc ->> 'snapshot_ts', '^[\d-]{10}T([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)$') AS TIMESTAMPTZ)
        AS snapshot_ts,
    from_json(doc -> 'values', '[["VARCHAR"]]') AS grid,
    coalesce(try_cast(doc ->> 'row_count' AS BIGINT), len(grid)) AS row_count
FROM (SELECT DISTINCT delivery_id, try_cast(payload AS JSON) AS doc FROM json_exports)
WHERE json_type(doc, '$.sheet_id') = 'VARCHAR'
    AND snapshot_ts IS NOT NULL
    AND coalesce(json_type(doc, '$.row_count'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
    AND json_type(doc, '$.values') = 'ARRAY'
    AND list_has_all(['NULL', 'ARRAY'], json_type(doc, '$.values[*]'))
    AND list_has_all(['NULL', 'VARCHAR'], json_type(doc, '$.values[*][*]'))
