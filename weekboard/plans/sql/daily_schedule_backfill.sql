-- uses: daily_rows as source_rows, daily_sheets as source_sheets, meetings
SELECT site_id, as_of, snapshot_id, coalesce(meeting_count, 0) AS meeting_count, first_start, last_start
FROM zoned_sites
JOIN source_sheets USING (sheet_id)
LEFT JOIN (
    SELECT
        site_id, as_of, count(*) AS meeting_count,
        min(next_occurrence) AS first_start, max(next_occurrence) AS last_start
    FROM meetings
    GROUP BY site_id, as_of
) USING (site_id, as_of)
