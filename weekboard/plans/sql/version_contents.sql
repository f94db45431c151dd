-- Every version with the ordered cells of its accepted listings.
-- uses: snapshot_rows as source_rows, accepted
SELECT versions.* EXCLUDE (grid), grid IS NOT NULL AS is_readable, coalesce(listed, []) AS content
FROM versions
LEFT JOIN (SELECT snapshot_id, list(content ORDER BY row_idx) AS listed FROM accepted GROUP BY ALL)
    USING (snapshot_id)
