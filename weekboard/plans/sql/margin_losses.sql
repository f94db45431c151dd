-- uses: judged
SELECT sheet_id, row_idx, if(row_idx < 3, 'header', 'footer') AS margin, day_text, time_text, title
FROM judged
WHERE NOT is_listing AND reject_reason IS NULL
