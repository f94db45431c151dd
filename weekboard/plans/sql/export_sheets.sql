-- Each sheet's newest valid delivery.
-- uses: deliveries
SELECT sheet_id, delivery_id AS edition, TIMESTAMPTZ '2024-01-31 15:00:00Z' AS as_of
FROM deliveries
QUALIFY row_number() OVER (PARTITION BY sheet_id ORDER BY snapshot_ts DESC, delivery_id DESC) = 1
