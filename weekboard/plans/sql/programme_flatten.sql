-- uses: sessions
SELECT
    programme_id, channel_idx, session_idx, site_id, channel_title, meeting_id, password, join_url,
    start_text, title, speaker, session_type, language
FROM sessions
