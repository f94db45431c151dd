SELECT 'sheet' AS kind, sheet_id AS name, count(DISTINCT row_idx) AS size
FROM sheet_rows ANTI JOIN sites USING (sheet_id)
GROUP BY sheet_id
UNION ALL
SELECT 'template', file_name, strlen(template_html)
FROM templates ANTI JOIN sites ON file_name = site_id || '.template.html'
