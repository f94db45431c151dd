-- uses: every_edition_rows as source_rows, timer_sheets as source_sheets, files
SELECT
    site_id, publish_count, as_of, reason, snapshot_id, meeting_count,
    sha256(page) AS html_sha256, sha256(document) AS json_sha256
FROM files
JOIN source_sheets USING (sheet_id, edition)
LEFT JOIN (SELECT sheet_id, version AS edition, snapshot_id FROM versions) USING (sheet_id, edition)
WHERE page IS NOT NULL
