-- Latest edit per position (ties to the larger edit_id); null-state edits ignored.
WITH e AS (SELECT DISTINCT * FROM cell_edits WHERE state IS NOT NULL),
merged AS (
    SELECT grid_id, i, j, state, edited_at, edit_id FROM (
        SELECT *, row_number() OVER (PARTITION BY grid_id, i, j ORDER BY edited_at DESC, edit_id DESC) AS rn FROM e
    ) WHERE rn = 1
)
SELECT * FROM merged
