-- The sheets of the full download on each Friday of 2024.
-- uses: source_rows
SELECT DISTINCT sheet_id, edition, TIMESTAMPTZ '2024-01-05 15:00:00Z' + to_hours(168 * week) AS as_of
FROM source_rows, range(52) weeks(week)
