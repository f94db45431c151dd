-- uses: csv_rows as source_rows, generate_schedule
SELECT * FROM generate_schedule
