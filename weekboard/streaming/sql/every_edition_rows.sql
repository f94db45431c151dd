-- The rows of every snapshot and, as edition -1, of the full download.
-- uses: snapshot_rows
SELECT sheet_id, version AS edition, row_idx, row_count, cells FROM snapshot_rows
UNION ALL
SELECT DISTINCT sheet_id, -1, row_idx, row_count, cells FROM sheet_rows
