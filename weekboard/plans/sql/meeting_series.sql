-- uses: accepted
SELECT
    sheet_id, min(row_idx) AS first_row_idx, title, start_hour, start_minute,
    array_to_string(list_sort(list(DISTINCT weekday)), ',') AS weekdays, count(*) AS listing_count
FROM accepted
GROUP BY sheet_id, title, meeting_id, join_url, start_hour, start_minute
