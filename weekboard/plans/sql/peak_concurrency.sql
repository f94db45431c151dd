-- uses: dated_meetings
SELECT
    site_id, platform, sum(starting)::BIGINT AS meeting_count, max(running) AS peak_count,
    first(moment ORDER BY running DESC, moment) AS peak_at
FROM (
    SELECT
        site_id, platform, moment, count(*) AS running,
        count(*) FILTER (next_occurrence = moment) AS starting
    FROM (SELECT DISTINCT site_id, platform, next_occurrence AS moment FROM dated_meetings)
    JOIN dated_meetings USING (site_id, platform)
    WHERE next_occurrence <= moment AND epoch(moment) < epoch(next_occurrence) + 3600
    GROUP BY site_id, platform, moment
)
GROUP BY site_id, platform
