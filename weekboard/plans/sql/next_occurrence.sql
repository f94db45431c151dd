-- uses: meetings
SELECT site_id, row_idx, anchor, next_occurrence FROM meetings
