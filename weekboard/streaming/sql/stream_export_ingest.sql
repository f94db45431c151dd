-- uses: deliveries
SELECT
    delivery_id, received_at, if(sheet_id IS NULL, 'quarantined', 'stored') AS outcome,
    sheet_id, snapshot_ts, row_count, len(grid) AS grid_rows
FROM (SELECT DISTINCT delivery_id, received_at FROM json_exports) LEFT JOIN deliveries USING (delivery_id)
