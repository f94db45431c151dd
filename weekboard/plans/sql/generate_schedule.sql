-- uses: meetings
SELECT
    site_id, position, row_idx, name, next_occurrence, platform, must_contact, join_url,
    feedback_email, open_meeting, gender
FROM meetings
