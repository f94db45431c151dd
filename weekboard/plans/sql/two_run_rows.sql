-- The rows before (edition 1) and after (edition 2) the snapshots.
-- uses: merge_snapshots
SELECT DISTINCT sheet_id, row_idx, row_count, cells, 1 AS edition FROM sheet_rows
UNION ALL
SELECT sheet_id, row_idx, row_count, cells, 2 FROM merge_snapshots
