-- uses: sessions
SELECT
    programme_id, channel_idx, session_idx, site_id,
    name_prefix || ': ' || coalesce(title, 'undefined') || ', with ' || coalesce(speaker, 'undefined')
        AS name,
    starts_at AS next_occurrence, 'zoom' AS platform, false AS must_contact, meeting_id, password,
    join_url, contact AS contact_info, '' AS notes, 60 AS duration_minutes, 'en' AS language,
    fellowship, false AS open_meeting, 'ALL' AS gender
FROM sessions
