-- Rows with their cells named, their recurrence read and their reject reason.
-- uses: source_rows
SELECT
    * EXCLUDE (day_name, clock, clock_hour),
    CASE
        WHEN time_text IS NULL THEN 'missing_time'
        WHEN NOT regexp_matches(time_text, '[0-9]') THEN 'time_without_digit'
        WHEN meeting_id IS NULL AND password IS NULL AND join_url IS NULL THEN 'no_connection'
        WHEN weekday IS NULL THEN 'bad_weekday'
        WHEN start_hour IS NULL THEN 'bad_time'
    END AS reject_reason,
    CASE
        WHEN start_hour <= 23 AND start_minute <= 59
        THEN (weekday - 1) * 1440 + start_hour * 60 + start_minute
    END AS week_minute
FROM (
    SELECT
        *,
        row_idx >= 3 AND row_idx < row_count - 2 AS is_listing,
        nullif(cells[1], '') AS day_text,
        nullif(cells[2], '') AS time_text,
        nullif(cells[3], '') AS title,
        nullif(cells[4], '') AS meeting_id,
        nullif(cells[5], '') AS password,
        nullif(cells[6], '') AS join_url,
        nullif(cells[7], '') AS contact,
        nullif(cells[8], '') AS notes,
        [day_text, time_text, title, meeting_id, password, join_url, contact, notes] AS content,
        lower(regexp_replace(day_text, '^[\t-\r\pZ\x{FEFF}]+|[\t-\r\pZ\x{FEFF}]+$', '', 'g')) AS day_name,
        list_position(
            ['monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday'],
            if(day_name = 'satrday', 'saturday', day_name)
        ) AS weekday,
        regexp_extract(
            time_text,
            '(?s)^[\t-\r ]*([0-9]{1,2}):[\t-\r ]*([0-9]{1,9}).*([AaPp])[Mm]$',
            ['hour', 'minute', 'half']
        ) AS clock,
        try_cast(clock['hour'] AS INTEGER) AS clock_hour,
        CASE
            WHEN upper(clock['half']) = 'A' THEN if(clock_hour = 12, 0, clock_hour)
            ELSE if(clock_hour = 12, 12, clock_hour + 12)
        END AS start_hour,
        try_cast(clock['minute'] AS INTEGER) AS start_minute
    FROM source_rows
)
