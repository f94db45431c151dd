-- uses: single_cell_rows as source_rows, listings
SELECT
    sheet_id,
    first(place ORDER BY days DESC, place) FILTER (days > 0) AS day_col,
    max(days) AS day_hits,
    first(place ORDER BY times DESC, place) FILTER (times > 0) AS time_col,
    max(times) AS time_hits,
    max(present) FILTER (place = 0) AS listing_count
FROM (
    SELECT
        sheet_id, edition::INTEGER AS place,
        count(weekday) AS days, count(start_hour) AS times, count(*) AS present
    FROM listings
    GROUP BY sheet_id, edition
)
GROUP BY sheet_id
HAVING day_col <> 0 OR time_col <> 1
