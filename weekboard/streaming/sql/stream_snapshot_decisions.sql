-- uses: version_contents
SELECT
    a.snapshot_id,
    a.sheet_id,
    c.snapshot_id AS current_snapshot_id,
    CASE
        WHEN NOT a.is_readable THEN 'unreadable'
        WHEN c.version > a.version THEN 'stale'
        WHEN c.content IS NOT DISTINCT FROM a.content THEN 'unchanged'
        ELSE 'publish'
    END AS decision
FROM (
    SELECT *, max(version) FILTER (is_readable) OVER (
        PARTITION BY sheet_id ORDER BY received_at, snapshot_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS current_version
    FROM version_contents
) a
LEFT JOIN version_contents c ON c.sheet_id = a.sheet_id AND c.version = a.current_version
