-- uses: sessions, meetings
WITH dated AS (
    SELECT programme_id, channel_idx, session_idx, site_id, starts_at
    FROM sessions SEMI JOIN zoned_sites USING (site_id)
    WHERE starts_at IS NOT NULL
),
nearby AS (
    SELECT
        site_id, starts_at, row_idx,
        date_trunc('week', timezone(zone, starts_at))::TIMESTAMP + to_minutes(week_minute)
            + to_weeks(shift) AS local_time,
        timezone(zone, local_time - INTERVAL 1 DAY) + INTERVAL 24 HOURS AS first_pass,
        if(timezone(zone, first_pass) = local_time, first_pass, timezone(zone, local_time)) AS meets_at
    FROM (SELECT DISTINCT site_id, starts_at FROM dated)
    JOIN meetings USING (site_id), unnest([-1, 0, 1]) weeks(shift)
)
SELECT dated.*, coalesce(clash_count, 0) AS clash_count, first_row_idx
FROM dated
LEFT JOIN (
    SELECT site_id, starts_at, count(*) AS clash_count, min(row_idx) AS first_row_idx
    FROM nearby
    WHERE abs(epoch_us(meets_at) - epoch_us(starts_at)) < 3600000000
    GROUP BY ALL
) USING (site_id, starts_at)
