-- uses: changed_sites, published
SELECT '/' || file_name AS path, site_id, change, meeting_count, strlen(body) AS byte_count
FROM published JOIN changed_sites USING (site_id)
WHERE edition = 2 AND change IN ('added', 'changed')
