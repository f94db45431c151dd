WITH snapshots AS (
    SELECT DISTINCT *, received_at <= TIMESTAMPTZ '2024-01-24 15:00:00Z' AS is_old FROM sheet_snapshots
)
SELECT
    * EXCLUDE (is_old),
    CASE
        WHEN NOT is_old THEN 'recent'
        WHEN grid IS NOT NULL AND row_number() OVER (
            PARTITION BY sheet_id, is_old, grid IS NULL ORDER BY snapshot_ts DESC, snapshot_id DESC
        ) = 1 THEN 'base'
        WHEN grid IS NULL AND row_number() OVER (
            PARTITION BY sheet_id, is_old ORDER BY snapshot_ts DESC, snapshot_id DESC
        ) = 1 THEN 'gone'
    END AS kept_as
FROM snapshots
QUALIFY kept_as IS NOT NULL
