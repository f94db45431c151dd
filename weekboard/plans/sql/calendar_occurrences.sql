-- uses: dated_meetings
SELECT
    site_id, row_idx, local_time::DATE AS local_date, starts_at, starts_at + INTERVAL 1 HOUR AS ends_at
FROM (
    SELECT
        site_id, row_idx,
        TIMESTAMP '2024-03-04' + to_weeks(week) + to_minutes(week_minute) AS local_time,
        timezone(zone, local_time - INTERVAL 1 DAY) + INTERVAL 24 HOURS AS first_pass,
        if(timezone(zone, first_pass) = local_time, first_pass, timezone(zone, local_time)) AS starts_at
    FROM dated_meetings, range(6) weeks(week)
)
