-- uses: meetings, programme_records
SELECT
    site_id,
    row_number() OVER (
        PARTITION BY site_id
        ORDER BY next_occurrence NULLS LAST, source DESC, row_idx, programme_id, channel_idx, session_idx
    ) AS position,
    source, row_idx, programme_id, channel_idx, session_idx, name, next_occurrence, platform
FROM (
    SELECT site_id, 'sheet' AS source, row_idx, name, next_occurrence, platform FROM meetings
    UNION ALL BY NAME
    SELECT *, 'programme' AS source
    FROM programme_records
    WHERE site_id IN (SELECT site_id FROM zoned_sites JOIN source_sheets USING (sheet_id))
)
