-- uses: friday_sheets as source_sheets, meetings
SELECT site_id, as_of, drift_minutes, count(*) AS meeting_count, min(row_idx) AS first_row_idx
FROM (
    SELECT
        site_id, as_of, row_idx,
        wall + INTERVAL 7 DAYS AS local_time,
        timezone(zone, local_time - INTERVAL 1 DAY) + INTERVAL 24 HOURS AS first_pass,
        if(timezone(zone, first_pass) = local_time, first_pass, timezone(zone, local_time)) AS meant,
        ((epoch(next_occurrence) - epoch(meant)) / 60)::INTEGER AS drift_minutes
    FROM meetings
    WHERE next_occurrence <> anchor
)
WHERE drift_minutes <> 0
GROUP BY ALL
