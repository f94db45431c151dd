-- uses: versions
SELECT
    snapshot_id,
    sheet_id,
    run_at,
    CASE
        WHEN run_at IS NULL THEN 'pending'
        WHEN EXISTS (
            SELECT * FROM versions newer
            WHERE newer.sheet_id = s.sheet_id AND newer.version > s.version
                AND newer.grid IS NOT NULL AND newer.received_at <= run_at
        ) THEN 'superseded'
        ELSE 'picked'
    END AS outcome,
    floor((epoch_us(run_at) - epoch_us(snapshot_ts)) / 1000000)::BIGINT AS lag_seconds
FROM (
    SELECT *, (SELECT min(fired_at) FROM run_triggers WHERE fired_at >= received_at) AS run_at
    FROM versions
    WHERE grid IS NOT NULL
) s
