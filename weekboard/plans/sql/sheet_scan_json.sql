-- uses: deliveries
SELECT
    delivery_id, generate_subscripts(grid, 1) - 1 AS row_idx, sheet_id, snapshot_ts, row_count,
    unnest(list_transform(grid, lambda r: list_transform(coalesce(r, []), lambda c: nullif(c, ''))))
        AS cells
FROM deliveries
