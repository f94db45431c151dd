-- The sheets before (edition 1) and after (edition 2) the snapshots.
-- uses: newest_versions
SELECT *, TIMESTAMPTZ '2024-01-17 15:00:00Z' AS as_of
FROM (
    SELECT sheet_id, 1 AS edition FROM sheet_rows
    UNION SELECT sheet_id, 2 FROM sheet_rows ANTI JOIN newest_versions USING (sheet_id)
    UNION SELECT sheet_id, 2 FROM newest_versions WHERE grid IS NOT NULL
)
