-- uses: meetings
SELECT
    site_id, row_idx, name, next_occurrence, platform, must_contact, meeting_id, password, join_url,
    contact AS contact_info, feedback_email, coalesce(notes, '') AS notes, 60 AS duration_minutes,
    'en' AS language, open_meeting, gender
FROM meetings
