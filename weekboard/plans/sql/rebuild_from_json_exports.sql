-- uses: export_rows as source_rows, export_sheets as source_sheets, published
SELECT file_name, site_id, content_type, edition AS delivery_id, meeting_count, body FROM published
