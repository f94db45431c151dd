-- uses: dated_meetings
SELECT row_number() OVER (ORDER BY next_occurrence, site_id, row_idx) AS position, *
FROM (
    SELECT
        next_occurrence, room, site_id, row_idx, name,
        count(*) OVER entry AS listing_count, count(DISTINCT site_id) OVER entry AS site_count
    FROM dated_meetings
    WINDOW entry AS (PARTITION BY next_occurrence, coalesce(room, row_idx || ':' || site_id))
    QUALIFY row_number() OVER (entry ORDER BY site_id, row_idx) = 1
)
