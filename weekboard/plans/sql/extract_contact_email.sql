-- uses: listings
SELECT sheet_id, row_idx, feedback_email FROM listings
