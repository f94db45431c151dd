-- uses: judged
SELECT
    site_id,
    max(row_count) - 2 AS raw_count,
    count(*) FILTER (is_listing) AS listing_count,
    count(reject_reason) FILTER (is_listing) AS rejected_count,
    listing_count - rejected_count AS published_count
FROM sites JOIN judged USING (sheet_id)
GROUP BY site_id
