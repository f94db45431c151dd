-- Each site's accepted listings with their next start, position and JSON.
-- uses: zoned_sites, source_sheets, accepted
SELECT
    *,
    row_number() OVER (PARTITION BY site_id, edition ORDER BY next_occurrence NULLS LAST, row_idx)
        AS position,
    list_transform(
        [name, meeting_id, password, join_url, contact, feedback_email, coalesce(notes, '')],
        lambda cell: array_to_string(list_transform(
            regexp_extract_all(to_json(cell)::VARCHAR, '\\u....|\\.|[^\\]+'),
            lambda piece: if(starts_with(piece, '\u'), lower(piece), piece)
        ), '')
    ) AS quoted,
    concat(
        '{"name":', quoted[1],
        ',"nextOccurrence":',
        coalesce(strftime(timezone('UTC', next_occurrence), '"%Y-%m-%dT%H:%M:%S.%gZ"'), 'null'),
        ',"connectionDetails":{"platform":"', platform,
        '","mustContactForConnectionInfo":', must_contact,
        ',"meetingId":' || quoted[2], ',"password":' || quoted[3], ',"joinUrl":' || quoted[4], '}',
        ',"contactInfo":' || quoted[5], ',"feedbackEmail":' || quoted[6], ',"notes":', quoted[7],
        ',"participantCount":"","durationMinutes":60',
        ',"metadata":{"hostLocation":"","language":"en","restrictions":{"openMeeting":', open_meeting,
        ',"gender":"', gender, '"}}}'
    ) AS json_text
FROM (
    SELECT
        *,
        date_trunc('week', timezone(zone, as_of))::TIMESTAMP + to_minutes(week_minute) AS wall,
        timezone(zone, wall - INTERVAL 1 DAY) + INTERVAL 24 HOURS AS earlier,
        if(timezone(zone, earlier) = wall, earlier, timezone(zone, wall)) AS anchor,
        if(anchor < as_of - INTERVAL 90 MINUTES, anchor + INTERVAL 168 HOURS, anchor)
            AS next_occurrence
    FROM zoned_sites JOIN source_sheets USING (sheet_id) JOIN accepted USING (sheet_id, edition)
)
