-- uses: snapshot_rows as source_rows, listings
SELECT
    timezone('UTC', date_trunc('hour', timezone('UTC', snapshot_ts))) AS window_start,
    coalesce(reject_reason, 'accepted') AS outcome,
    count(*) AS listing_count,
    count(DISTINCT snapshot_id) AS snapshot_count
FROM listings
GROUP BY ALL
