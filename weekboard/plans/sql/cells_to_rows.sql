SELECT
    sheet_id, row_idx, row_count,
    list_transform(range(8), lambda i: nullif(texts[list_position(positions, i)], '')) AS cells
FROM (
    SELECT
        sheet_id, row_idx, max(row_count) AS row_count,
        list(col_idx ORDER BY col_idx) AS positions, list(cell_value ORDER BY col_idx) AS texts
    FROM sheet_cells
    GROUP BY sheet_id, row_idx
)
