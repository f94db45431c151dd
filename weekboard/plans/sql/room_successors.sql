-- Chains are walked backwards from their last move, so those without an end are never reached.
-- uses: snapshot_rows as source_rows, accepted
WITH RECURSIVE moves AS (
    SELECT a.room, last(b.room ORDER BY b.snapshot_ts, b.snapshot_id, b.row_idx) AS next_room
    FROM accepted a
    JOIN accepted b ON a.sheet_id = b.sheet_id AND a.version + 1 = b.version
        AND a.row_idx = b.row_idx AND a.title = b.title AND a.room <> b.room
    GROUP BY a.room
),
ends AS (
    SELECT room, next_room AS final_room, 1::BIGINT AS hops
    FROM moves
    WHERE next_room NOT IN (SELECT room FROM moves)
    UNION ALL
    SELECT moves.room, final_room, hops + 1 FROM moves JOIN ends ON next_room = ends.room
)
SELECT room, next_room, final_room, hops FROM moves LEFT JOIN ends USING (room)
