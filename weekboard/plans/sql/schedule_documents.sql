-- uses: files
SELECT site_id, meeting_count, strlen(document) AS byte_count, sha256(document) AS sha256 FROM files
