-- uses: two_run_rows as source_rows, two_run_sheets as source_sheets, files
SELECT
    site_id,
    CASE
        WHEN one.document IS NULL THEN 'added'
        WHEN two.document IS NULL THEN 'removed'
        WHEN one.texts IS NOT DISTINCT FROM two.texts THEN 'unchanged'
        ELSE 'changed'
    END AS change,
    one.meeting_count AS old_count,
    two.meeting_count AS new_count
FROM (SELECT * FROM files WHERE edition = 1) one
FULL JOIN (SELECT * FROM files WHERE edition = 2) two USING (site_id)
