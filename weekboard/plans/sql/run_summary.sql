-- How a rebuild ends that runs through.
-- uses: site_status, site_counts, files
SELECT
    'finished' AS run_state,
    if(status = 'ok' AND page IS NULL, 'write_failed', status) AS status,
    count(*) AS site_count,
    count(*) FILTER (page IS NOT NULL AND meeting_count = 0) AS empty_site_count,
    coalesce(sum(meeting_count) FILTER (page IS NOT NULL), 0)::BIGINT AS meeting_count,
    coalesce(sum(rejected_count), 0)::BIGINT AS rejected_count,
    min(site_id) AS example_site_id
FROM site_status LEFT JOIN site_counts USING (site_id) LEFT JOIN files USING (site_id)
GROUP BY 2
