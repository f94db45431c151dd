-- The rows between the margins, with all that their title, link, id and contact say.
-- uses: judged
SELECT
    *,
    coalesce(title, '<Untitled Meeting>') AS name,
    CASE
        WHEN contains(join_url, 'mailto:') THEN 'email'
        WHEN contains(join_url, '.zoom.us/') THEN 'zoom'
        WHEN regexp_matches(
            regexp_replace(join_url, '^[\t-\r\pZ\x{FEFF}]+|[\t-\r\pZ\x{FEFF}]+$', '', 'g'),
            replace('(?i)http.://join.skype.', '.', '[^\n\r\x{2028}\x{2029}]')
        ) THEN 'skype'
        WHEN contains(join_url, 'tel:') THEN 'phone-number'
        ELSE 'unknown'
    END AS platform,
    join_url IS NULL AS must_contact,
    CASE
        WHEN regexp_matches(title, '(?i)women|woman|female') THEN 'WOMEN_ONLY'
        WHEN regexp_matches(title, '(?i)men|man|male') THEN 'MEN_ONLY'
        ELSE 'ALL'
    END AS gender,
    coalesce(regexp_matches(title, '(?i)(^|[\t-\r\pZ\x{FEFF}])open[\t-\r\pZ\x{FEFF}]'), false)
        AS open_meeting,
    regexp_replace(
        lower(contact),
        replace('_+at_+|_*(\[at\]|\(at\)|<at>)_*', '_', '[\t-\r\pZ\x{FEFF}]'), '@', 'g'
    ) AS contact_with_at,
    regexp_replace(
        contact_with_at,
        replace('_+dot_+|_*(\[dot\]|\(dot\)|<dot>)_*', '_', '[\t-\r\pZ\x{FEFF}]'), '.', 'g'
    ) AS contact_with_dot,
    nullif(regexp_extract(contact_with_dot, '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}'), '')
        AS feedback_email,
    regexp_replace(meeting_id, '[^0-9]', '', 'g') AS id_digits,
    if(length(id_digits) >= 9, id_digits, NULL) AS room
FROM judged
WHERE is_listing
