-- uses: site_listings
SELECT
    site_id,
    count(*) AS listing_count,
    count(*) FILTER (NOT regexp_matches(meeting_id, '[A-Za-z]')) AS id_without_letters,
    count(*) FILTER (regexp_matches(meeting_id, '[0-9]{3}')) AS id_with_digits,
    count(*) FILTER (regexp_matches(password, '[A-Za-z0-9]')) AS password_alphanumeric,
    count(*) FILTER (regexp_matches(title, '(?i)(^|[\t-\r\pZ\x{FEFF}])aa[\t-\r\pZ\x{FEFF}]'))
        AS title_aa,
    count(*) FILTER (
        regexp_matches(join_url, replace('(?i)http.://.*.zoom.us', '.', '[^\n\r\x{2028}\x{2029}]'))
    ) AS zoom_links,
    count(*) FILTER (regexp_matches(join_url, '(?i)tel:')) AS tel_links,
    count(*) FILTER (regexp_matches(join_url, '(?i)mailto:')) AS mailto_links
FROM site_listings
GROUP BY site_id
