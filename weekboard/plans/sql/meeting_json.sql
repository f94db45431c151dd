-- uses: meetings
SELECT site_id, position, json_text FROM meetings
