WITH planned AS (
    SELECT
        site_id,
        instr(template_html, '/* INJECT_SCHEDULE_JSON */') AS marker,
        if(
            marker = 0,
            template_html,
            template_html[:marker - 1] || 'const JSON_SCHEDULE=' || replace(j.body, '<', '\' || 'u003c')
                || template_html[marker + length('/* INJECT_SCHEDULE_JSON */'):]
        ) AS new_page,
        CASE
            WHEN site_id = '' OR regexp_matches(site_id, '[/\\]') THEN 'bad_site_id'
            WHEN template_html IS NULL THEN 'missing_template'
            WHEN json_type(try_cast(j.body AS JSON), '$.meetings') IS DISTINCT FROM 'ARRAY' THEN 'no_schedule'
            WHEN h.body = new_page THEN 'unchanged'
            ELSE 'written'
        END AS action,
        if(action = 'written', new_page, h.body) AS page
    FROM sites
    LEFT JOIN templates t ON t.file_name = site_id || '.template.html'
    LEFT JOIN site_files h ON h.file_name = site_id || '.html'
    LEFT JOIN site_files j ON j.file_name = site_id || '.json'
)
SELECT site_id, action, strlen(page) AS byte_count, sha256(page) AS sha256 FROM planned
