-- Each sheet's last version.
-- uses: versions
SELECT * FROM versions QUALIFY version = max(version) OVER (PARTITION BY sheet_id)
