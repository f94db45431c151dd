-- uses: version_contents
WITH copies AS (SELECT sheet_id, version, content, count(*) AS n FROM accepted GROUP BY ALL),
kept AS (
    SELECT b.sheet_id, b.version, sum(least(a.n, b.n))::BIGINT AS n
    FROM copies a
    JOIN copies b ON a.sheet_id = b.sheet_id AND a.version + 1 = b.version
        AND a.content IS NOT DISTINCT FROM b.content
    GROUP BY ALL
)
SELECT
    b.snapshot_id, b.sheet_id, b.snapshot_ts, a.snapshot_id AS previous_snapshot_id,
    len(b.content) - coalesce(n, 0) AS added_count,
    len(a.content) - coalesce(n, 0) AS removed_count,
    coalesce(n, 0) AS kept_count
FROM version_contents a
JOIN version_contents b ON a.sheet_id = b.sheet_id AND a.version + 1 = b.version
LEFT JOIN kept ON kept.sheet_id = b.sheet_id AND kept.version = b.version
