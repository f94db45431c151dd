-- uses: dated_meetings
SELECT
    a.site_id, a.row_idx, room, a.next_occurrence, count(*) AS conflict_count,
    count(*) FILTER (a.site_id <> b.site_id) AS other_site_count
FROM dated_meetings a JOIN dated_meetings b USING (room)
WHERE a.name <> b.name AND abs(epoch(a.next_occurrence) - epoch(b.next_occurrence)) < 3600
GROUP BY a.site_id, a.row_idx, room, a.next_occurrence
