-- uses: snapshot_rows as source_rows, accepted
SELECT
    first_snapshot_id, first_row_idx, runs.sheet_id, day_text, time_text, title, valid_from,
    snapshot_ts AS valid_to, version_count
FROM (
    SELECT
        sheet_id, day_text, time_text, title,
        first(snapshot_id ORDER BY version) AS first_snapshot_id,
        first(row_idx ORDER BY version, row_idx) AS first_row_idx,
        min(snapshot_ts) AS valid_from,
        max(version) AS last_version,
        count(DISTINCT version) AS version_count
    FROM (
        SELECT *, version - dense_rank() OVER (PARTITION BY sheet_id, content ORDER BY version) AS run
        FROM accepted
    )
    GROUP BY sheet_id, content, run, day_text, time_text, title
) runs
LEFT JOIN versions ON versions.sheet_id = runs.sheet_id AND version = last_version + 1
