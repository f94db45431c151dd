-- uses: published
SELECT
    file_name,
    CASE WHEN p.body IS NULL THEN 'kept' WHEN s.body IS NULL THEN 'inserted' ELSE 'replaced' END AS action,
    coalesce(p.content_type, s.content_type) AS content_type,
    if(p.body IS NULL, modified_at, TIMESTAMPTZ '2024-01-17 15:00:00Z') AS modified_at,
    strlen(coalesce(p.body, s.body)) AS byte_count
FROM site_files s FULL JOIN published p USING (file_name)
