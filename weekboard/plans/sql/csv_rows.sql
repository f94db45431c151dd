-- The rows of the CSV files.
-- uses: sheet_scan_csv
SELECT *, 0 AS edition FROM sheet_scan_csv
