-- The listings that can be published.
-- uses: listings
SELECT * FROM listings WHERE reject_reason IS NULL
