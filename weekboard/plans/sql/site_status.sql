-- uses: zoned_sites
SELECT
    site_id,
    site_name,
    CASE
        WHEN site_id = '' OR regexp_matches(site_id, '[/\\]') THEN 'bad_site_id'
        WHEN site_id NOT IN (SELECT site_id FROM zoned_sites) THEN 'bad_timezone'
        WHEN sheet_id IS NULL OR sheet_id NOT IN (SELECT sheet_id FROM sheet_rows) THEN 'missing_sheet'
        WHEN site_id || '.template.html' NOT IN (SELECT file_name FROM templates) THEN 'missing_template'
        ELSE 'ok'
    END AS status
FROM sites
