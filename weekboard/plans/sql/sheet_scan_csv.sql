-- A sound file is a gapless sequence of fields, each with the comma or line end that closes it.
WITH bodies AS (
    SELECT
        file_name[:-5] AS sheet_id,
        regexp_replace(body, '^\x{FEFF}', '') AS bare,
        if(ends_with(bare, chr(10)), bare, bare || chr(13) || chr(10)) AS closed,
        regexp_extract_all(closed, '("([^"]|"")*"|[^",\r\n]*)(,|\r?\n)') AS pieces
    FROM csv_exports
    WHERE ends_with(file_name, '.csv')
),
fields AS (
    SELECT
        *,
        regexp_replace(piece, '(,|\r?\n)$', '') AS field,
        count(*) FILTER (ends_with(piece, chr(10))) OVER (
            PARTITION BY sheet_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS row_idx
    FROM (
        SELECT sheet_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
        FROM bodies
        WHERE array_to_string(pieces, '') = closed
    )
),
records AS (
    SELECT sheet_id, row_idx, list(field ORDER BY place) AS fields FROM fields GROUP BY ALL
)
SELECT
    sheet_id, row_idx, count(*) OVER file AS row_count,
    list_transform(
        fields, lambda f: nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
    ) AS cells
FROM records
WINDOW file AS (PARTITION BY sheet_id)
QUALIFY min(len(fields)) OVER file = max(len(fields)) OVER file AND NOT bool_or(fields = ['']) OVER file
