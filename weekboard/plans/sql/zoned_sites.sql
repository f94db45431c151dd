-- The sites with a valid timezone. ICU also lists three-letter names that IANA doesn't have.
SELECT site_id, sheet_id, coalesce(timezone, 'America/New_York') AS zone
FROM sites
WHERE timezone IS NULL OR timezone IN (
    SELECT name FROM pg_timezone_names()
    WHERE name NOT LIKE 'SystemV/%' AND (
        length(name) <> 3 OR regexp_matches(name, 'CET|EET|EST|GMT|HST|MET|MST|PRC|RO[CK]|UCT|UTC|WET')
    )
)
