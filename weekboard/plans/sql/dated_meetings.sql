-- The meetings that have a start.
-- uses: meetings
SELECT * FROM meetings WHERE next_occurrence IS NOT NULL
