-- The two files of every site that can be published.
-- uses: files
SELECT
    site_id || suffix AS file_name, site_id, sheet_id, edition, content_type, meeting_count,
    if(suffix = '.html', page, document) AS body
FROM files, (VALUES ('.html', 'text/html'), ('.json', 'application/json')) k(suffix, content_type)
WHERE page IS NOT NULL
