-- The rows of the cell-by-cell download.
-- uses: cells_to_rows
SELECT *, 0 AS edition FROM cells_to_rows
