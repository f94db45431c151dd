-- uses: listings
SELECT sheet_id, row_idx, reject_reason, day_text, time_text, title
FROM listings
WHERE reject_reason IS NOT NULL
