-- uses: version_contents
WITH counts AS (
    SELECT
        snapshot_id, sheet_id, snapshot_ts, version, len(content) AS accepted_count,
        max(len(content)) OVER (
            PARTITION BY sheet_id ORDER BY version ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
        ) AS baseline_count
    FROM version_contents
    WHERE is_readable
)
SELECT
    * EXCLUDE (version),
    (
        SELECT min(later.snapshot_ts) FROM counts later
        WHERE later.sheet_id = c.sheet_id AND later.version > c.version
            AND later.accepted_count * 2 >= c.baseline_count
    ) AS recovered_at
FROM counts c
WHERE accepted_count * 2 < baseline_count
