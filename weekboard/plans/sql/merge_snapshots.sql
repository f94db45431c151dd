-- uses: newest_versions, snapshot_rows
SELECT DISTINCT sheet_id, row_idx, row_count, cells, NULL::BIGINT AS snapshot_id
FROM sheet_rows ANTI JOIN newest_versions USING (sheet_id)
UNION ALL
SELECT sheet_id, row_idx, row_count, cells, snapshot_id
FROM snapshot_rows SEMI JOIN newest_versions USING (snapshot_id)
