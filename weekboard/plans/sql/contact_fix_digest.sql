-- uses: listings
SELECT
    feedback_email,
    count(*) AS listing_count,
    count(reject_reason) AS rejected_count,
    count(DISTINCT sheet_id) FILTER (reject_reason IS NOT NULL) AS sheet_count,
    first(reject_reason ORDER BY alike DESC, reject_reason) AS top_reason,
    first(sheet_id ORDER BY alike DESC, reject_reason, sheet_id) AS example_sheet_id,
    first(row_idx ORDER BY alike DESC, reject_reason, sheet_id, row_idx) AS example_row_idx
FROM (
    SELECT *, count(reject_reason) OVER (PARTITION BY feedback_email, reject_reason) AS alike
    FROM listings
    WHERE feedback_email IS NOT NULL
)
GROUP BY feedback_email
HAVING rejected_count > 0
