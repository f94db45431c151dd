-- uses: last_firing_sheets as source_sheets, meetings
SELECT site_id, position, as_of, row_idx, name, next_occurrence FROM meetings
