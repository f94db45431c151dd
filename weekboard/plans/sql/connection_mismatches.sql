-- uses: accepted
SELECT
    sheet_id,
    row_idx,
    room,
    nullif(regexp_extract(join_url, '/j/([0-9]+)', 1), '') AS link_room,
    coalesce(link_room <> room, false) AS link_differs,
    count(DISTINCT nullif(
        regexp_replace(password, '^[\t-\r\pZ\x{FEFF}]+|[\t-\r\pZ\x{FEFF}]+$', '', 'g'), ''
    )) OVER (PARTITION BY room) AS password_count
FROM accepted
WHERE room IS NOT NULL
QUALIFY link_differs OR password_count > 1
