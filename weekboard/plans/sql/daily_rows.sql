-- The rows of those sheets.
-- uses: daily_sheets
SELECT DISTINCT sheet_id, edition, row_idx, row_count, cells
FROM daily_sheets JOIN sheet_rows USING (sheet_id)
WHERE snapshot_id IS NULL
UNION ALL
SELECT sheet_id, edition, generate_subscripts(grid, 1) - 1, row_count, unnest(grid)
FROM daily_sheets JOIN versions USING (sheet_id, snapshot_id)
