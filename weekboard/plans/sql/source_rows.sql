-- The distinct rows of the full download. An edition tells states of one sheet apart.
SELECT DISTINCT *, 0 AS edition FROM sheet_rows
