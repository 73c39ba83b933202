-- Positions set at 2026-03-16 00:00 UTC by the latest edit not after that moment.
WITH e AS (
    SELECT DISTINCT * FROM cell_edits
    WHERE state IS NOT NULL AND edited_at <= TIMESTAMPTZ '2026-03-16 00:00:00+00'
),
w AS (
    SELECT *, row_number() OVER (PARTITION BY grid_id, i, j ORDER BY edited_at DESC, edit_id DESC) AS rn FROM e
)
SELECT grid_id, i, j, edited_at, edit_id FROM w WHERE rn = 1 AND state = 1
