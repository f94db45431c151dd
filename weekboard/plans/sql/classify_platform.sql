-- uses: listings
SELECT sheet_id, row_idx, platform, must_contact FROM listings
