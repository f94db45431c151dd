-- uses: streamed_rows as source_rows, streamed_sheets as source_sheets, files
SELECT
    site_id, edition AS snapshot_id, as_of AS snapshot_ts, meeting_count,
    sha256(page) AS html_sha256, sha256(document) AS json_sha256
FROM files JOIN source_sheets USING (sheet_id, edition)
WHERE page IS NOT NULL
