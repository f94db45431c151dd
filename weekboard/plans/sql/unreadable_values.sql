-- DuckDB measures edits in bytes, so each other character is replaced by one byte first.
-- uses: listings
SELECT
    *,
    (
        SELECT first(name ORDER BY edits, number)
        FROM (
            SELECT name, number, levenshtein(name, regexp_replace(
                lower(regexp_replace(raw_text, '^[\t-\r\pZ\x{FEFF}]+|[\t-\r\pZ\x{FEFF}]+$', '', 'g')),
                '[^a-z]', '?', 'g'
            )) AS edits
            FROM unnest(['monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday'])
                WITH ORDINALITY days(name, number)
        )
        WHERE field = 'day' AND edits <= 2
    ) AS suggestion
FROM (
    SELECT field, raw_text, count(*) AS listing_count, count(DISTINCT sheet_id) AS sheet_count
    FROM (
        SELECT sheet_id, 'day' AS field, day_text AS raw_text FROM listings WHERE weekday IS NULL
        UNION ALL
        SELECT sheet_id, 'time', time_text FROM listings WHERE start_hour IS NULL
    )
    WHERE raw_text IS NOT NULL
    GROUP BY field, raw_text
)
