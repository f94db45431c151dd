-- uses: listings
SELECT
    site_id, row_idx, sheet_id, coalesce(timezone, 'America/New_York') AS timezone,
    day_text, time_text, title, meeting_id, password, join_url, contact, notes
FROM sites JOIN listings USING (sheet_id)
