-- Distinct snapshots, numbered within their sheet in the order of saving.
SELECT
    * REPLACE (coalesce(row_count, len(grid)) AS row_count),
    row_number() OVER (PARTITION BY sheet_id ORDER BY snapshot_ts, snapshot_id) AS version
FROM (SELECT DISTINCT * FROM sheet_snapshots)
