-- The sheets that exist at each day's first run, with the snapshot known then.
-- uses: versions
SELECT sheet_id, as_of AS edition, as_of, arg_max(snapshot_id, version) AS snapshot_id
FROM (SELECT min(fired_at) AS as_of FROM run_triggers GROUP BY timezone('UTC', fired_at)::DATE)
JOIN (
    SELECT sheet_id, snapshot_id, version, received_at FROM versions WHERE grid IS NOT NULL
    UNION ALL BY NAME
    SELECT DISTINCT sheet_id FROM sheet_rows
) ON received_at IS NULL OR received_at <= as_of
GROUP BY sheet_id, as_of
