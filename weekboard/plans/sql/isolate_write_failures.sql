-- uses: site_status, files
WITH stored AS (
    SELECT *, content_type IS NULL OR modified_at < TIMESTAMPTZ '2024-01-01 00:00:00Z' AS is_locked
    FROM site_files
),
tried AS (
    SELECT
        site_id, status, page, document, h.body AS old_page, j.body AS old_document,
        CASE
            WHEN status <> 'ok' THEN NULL
            WHEN h.is_locked OR contains(site_id, chr(0)) OR strlen(site_id || '.html') > 255 THEN '.html'
            WHEN j.is_locked THEN '.json'
        END AS refused
    FROM site_status
    LEFT JOIN files USING (site_id)
    LEFT JOIN stored h ON h.file_name = site_id || '.html'
    LEFT JOIN stored j ON j.file_name = site_id || '.json'
)
SELECT
    site_id,
    CASE WHEN status <> 'ok' THEN status WHEN refused IS NULL THEN 'published' ELSE 'write_failed' END
        AS outcome,
    site_id || refused AS failed_file,
    sha256(if(outcome = 'published' OR refused = '.json', page, old_page)) AS html_sha256,
    sha256(if(outcome = 'published', document, old_document)) AS json_sha256
FROM tried
