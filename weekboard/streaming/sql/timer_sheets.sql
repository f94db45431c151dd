-- Each sheet's last publication by the timer, and how many there were.
-- uses: versions, accepted
WITH RECURSIVE contents AS (
    SELECT sheet_id, edition, md5(to_json(list(content ORDER BY row_idx))::VARCHAR) AS digest
    FROM accepted
    GROUP BY ALL
),
editions AS (
    SELECT sheet_id, version AS edition, received_at FROM versions WHERE grid IS NOT NULL
    UNION ALL
    SELECT DISTINCT sheet_id, -1, TIMESTAMPTZ '-infinity' FROM sheet_rows
),
seen AS (
    SELECT sheet_id, fired_at, max(edition) AS edition, arg_max(coalesce(digest, ''), edition) AS digest
    FROM editions
    LEFT JOIN contents USING (sheet_id, edition)
    JOIN (SELECT DISTINCT fired_at FROM run_triggers) ON received_at <= fired_at
    GROUP BY sheet_id, fired_at
),
steps AS (
    SELECT sheet_id, min(fired_at) AS fired_at, arg_min(digest, fired_at) AS digest, 'first' AS reason
    FROM seen
    GROUP BY sheet_id
    UNION ALL
    SELECT
        s.sheet_id, min(s.fired_at), arg_min(s.digest, s.fired_at),
        arg_min(if(s.digest = p.digest, 'aged', 'changed'), s.fired_at)
    FROM steps p JOIN seen s ON s.sheet_id = p.sheet_id AND s.fired_at > p.fired_at
    WHERE s.digest <> p.digest OR epoch_us(s.fired_at) - epoch_us(p.fired_at) >= 43200000000
    GROUP BY s.sheet_id
)
SELECT
    sheet_id, max(edition) AS edition, max(fired_at) AS as_of, count(*) AS publish_count,
    arg_max(reason, fired_at) AS reason
FROM steps JOIN seen USING (sheet_id, fired_at)
GROUP BY sheet_id
