-- The sheets of the full download at the timer's last firing.
-- uses: source_rows
SELECT DISTINCT sheet_id, edition, as_of
FROM source_rows, (SELECT max(fired_at) AS as_of FROM run_triggers)
WHERE as_of IS NOT NULL
