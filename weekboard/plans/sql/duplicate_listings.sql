-- uses: accepted
SELECT sheet_id, row_idx, min(row_idx) OVER twins AS first_row_idx, count(*) OVER twins AS copy_count
FROM accepted
WINDOW twins AS (
    PARTITION BY
        sheet_id, weekday, start_hour, start_minute, coalesce(id_digits, ''),
        translate(
            regexp_replace(coalesce(title, ''), '^[\t-\r\pZ\x{FEFF}]+|[\t-\r\pZ\x{FEFF}]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ),
        regexp_replace(coalesce(join_url, ''), '^[\t-\r\pZ\x{FEFF}]+|[\t-\r\pZ\x{FEFF}]+$', '', 'g')
)
QUALIFY row_idx > first_row_idx
