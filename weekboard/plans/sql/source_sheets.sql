-- The sheets that exist, with the instant for which they are scheduled.
-- uses: source_rows
SELECT DISTINCT sheet_id, edition, TIMESTAMPTZ '2024-01-17 15:00:00Z' AS as_of FROM source_rows
