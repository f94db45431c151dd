-- The sheets of the full download at the start of the run that stopped.
-- uses: source_rows
SELECT DISTINCT sheet_id, edition, TIMESTAMPTZ '2024-01-10 15:00:00Z' AS as_of FROM source_rows
