-- uses: meetings
SELECT
    coalesce(zone, '*') AS timezone,
    coalesce(platform, '*') AS platform,
    coalesce(gender, '*') AS gender,
    count(*) AS meeting_count,
    count(DISTINCT site_id) AS site_count,
    count(*) FILTER (open_meeting) AS open_count,
    count(*) FILTER (must_contact) AS must_contact_count,
    count(DISTINCT feedback_email) AS contact_count
FROM meetings m
GROUP BY CUBE (m.zone, m.platform, m.gender)
HAVING count(*) > 0
