-- The document of every site with a valid timezone and a sheet, and its page if it can have one.
-- uses: zoned_sites, source_sheets, meetings
SELECT
    *,
    instr(template_html, '/* INJECT_SCHEDULE_JSON */') AS marker,
    CASE
        WHEN site_id = '' OR strlen(site_id || '.html') > 255 OR regexp_matches(site_id, '[/\\\x00]')
            THEN NULL
        WHEN marker = 0 THEN template_html
        ELSE template_html[:marker - 1] || 'const JSON_SCHEDULE=' || replace(document, '<', '\u003c')
            || template_html[marker + length('/* INJECT_SCHEDULE_JSON */'):]
    END AS page
FROM (
    SELECT
        site_id,
        sheet_id,
        edition,
        texts,
        coalesce(meeting_count, 0) AS meeting_count,
        concat(
            '{"metadata":{"scheduleType":"fullWeek","generatedAt":"',
            strftime(timezone('UTC', as_of), '%Y-%m-%dT%H:%M:%S.%gZ'), '"},"meetings":[', texts, ']}'
        ) AS document
    FROM zoned_sites
    JOIN source_sheets USING (sheet_id)
    LEFT JOIN (
        SELECT
            site_id, edition, count(*) AS meeting_count,
            string_agg(json_text, ',' ORDER BY position) AS texts
        FROM meetings
        GROUP BY site_id, edition
    ) USING (site_id, edition)
)
LEFT JOIN templates ON file_name = site_id || '.template.html'
