SELECT
    file_name[:-15] AS site_id,
    template_html,
    (len(string_split(template_html, '/* INJECT_SCHEDULE_JSON */')) - 1)::INTEGER AS marker_count,
    nullif(instr(template_html, '/* INJECT_SCHEDULE_JSON */'), 0)::INTEGER AS first_marker
FROM templates
WHERE ends_with(file_name, '.template.html')
