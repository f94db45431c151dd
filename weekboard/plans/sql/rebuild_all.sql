-- uses: published
SELECT
    file_name, site_id, content_type, meeting_count, strlen(body) AS byte_count, sha256(body) AS sha256
FROM published
