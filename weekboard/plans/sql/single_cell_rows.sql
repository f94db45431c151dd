-- Every cell as the day and the time of a row of its own. The edition is its position.
SELECT * REPLACE ([cells[edition + 1], cells[edition + 1]] AS cells)
FROM (SELECT *, unnest(range(greatest(len(cells), 1))) AS edition FROM (SELECT DISTINCT * FROM sheet_rows))
