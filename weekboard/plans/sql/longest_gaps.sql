-- A gap opens where a listing ends while no other runs, and lasts until the nearest start.
-- uses: accepted
WITH starts AS (SELECT DISTINCT sheet_id, week_minute FROM accepted WHERE week_minute IS NOT NULL),
gaps AS (
    SELECT
        sheet_id,
        (a.week_minute + 60) % 10080 AS opens,
        min((b.week_minute - a.week_minute - 60 + 20160) % 10080) AS minutes
    FROM starts a JOIN starts b USING (sheet_id)
    GROUP BY sheet_id, a.week_minute
    HAVING min((a.week_minute + 60 - b.week_minute + 10080) % 10080) >= 60
)
SELECT
    sheet_id,
    (10080 - coalesce(sum(minutes), 0))::INTEGER AS covered_minutes,
    count(minutes)::INTEGER AS gap_count,
    coalesce(max(minutes), 0) AS gap_minutes,
    first(opens ORDER BY minutes DESC, opens) AS gap_start
FROM (SELECT DISTINCT sheet_id FROM starts) LEFT JOIN gaps USING (sheet_id)
GROUP BY sheet_id
