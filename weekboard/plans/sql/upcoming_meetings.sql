-- uses: dated_meetings
SELECT
    site_id,
    gender,
    (row_number() OVER (PARTITION BY site_id, gender ORDER BY position))::INTEGER AS place,
    row_idx,
    name,
    next_occurrence,
    ((epoch(next_occurrence) - epoch(as_of)) / 60)::INTEGER AS minutes_until,
    join_url
FROM dated_meetings
QUALIFY place <= 5
