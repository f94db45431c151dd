-- uses: stopped_run_sheets as source_sheets, files
SELECT
    site_id,
    CASE
        WHEN h.modified_at >= TIMESTAMPTZ '2024-01-10 15:00:00Z'
            AND j.modified_at >= TIMESTAMPTZ '2024-01-10 15:00:00Z' THEN 'skipped'
        WHEN page IS NOT NULL THEN 'republished'
        ELSE 'failed'
    END AS action,
    strlen(if(action = 'republished', page, h.body)) AS html_bytes,
    strlen(if(action = 'republished', document, j.body)) AS json_bytes
FROM sites
LEFT JOIN files USING (site_id)
LEFT JOIN site_files h ON h.file_name = site_id || '.html'
LEFT JOIN site_files j ON j.file_name = site_id || '.json'
