-- uses: files
SELECT site_id, marker > 0 AS injected, strlen(page) AS byte_count, sha256(page) AS sha256
FROM files
WHERE page IS NOT NULL
