-- Each sheet's newest readable snapshot, scheduled for the time it was saved.
-- uses: versions
SELECT sheet_id, arg_max(snapshot_id, version) AS edition, max(snapshot_ts) AS as_of
FROM versions
WHERE grid IS NOT NULL
GROUP BY sheet_id
