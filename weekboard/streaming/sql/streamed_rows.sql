-- The rows of every snapshot.
-- uses: snapshot_rows
SELECT sheet_id, snapshot_id AS edition, row_idx, row_count, cells FROM snapshot_rows
