-- uses: listings
SELECT sheet_id, row_idx, weekday, start_hour, start_minute FROM listings
