-- The rows of every valid delivery.
-- uses: sheet_scan_json
SELECT *, delivery_id AS edition FROM sheet_scan_json
