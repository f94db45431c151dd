-- uses: versions
SELECT
    sheet_id, min(snapshot_ts) AS first_save, max(snapshot_ts) AS last_save, count(*) AS save_count,
    arg_max(snapshot_id, version) AS last_snapshot_id
FROM (
    SELECT *, count(*) FILTER (paused) OVER (PARTITION BY sheet_id ORDER BY version) AS session
    FROM (
        SELECT
            *,
            snapshot_ts - INTERVAL 30 MINUTES
                > lag(snapshot_ts) OVER (PARTITION BY sheet_id ORDER BY version) AS paused
        FROM versions
    )
)
GROUP BY sheet_id, session
