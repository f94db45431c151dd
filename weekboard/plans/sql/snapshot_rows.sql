-- The rows of every version.
-- uses: versions
SELECT * EXCLUDE (grid), generate_subscripts(grid, 1) - 1 AS row_idx, unnest(grid) AS cells
FROM versions
