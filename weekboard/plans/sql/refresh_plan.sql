-- From each publication, step to the first later firing that has other content or is 12 hours on.
-- uses: version_contents
WITH RECURSIVE seen AS (
    SELECT
        sheet_id, fired_at, arg_max(snapshot_id, version) AS snapshot_id, arg_max(digest, version) AS digest
    FROM (SELECT *, md5(to_json(content)::VARCHAR) AS digest FROM version_contents WHERE is_readable)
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
SELECT sheet_id, fired_at, snapshot_id, reason FROM steps JOIN seen USING (sheet_id, fired_at)
