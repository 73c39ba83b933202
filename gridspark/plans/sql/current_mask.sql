-- Cells from records, overridden by the latest edit of each position, inside usable extents.
WITH r AS (SELECT DISTINCT * FROM cell_records),
cells AS (
    SELECT r.grid_id, r.i, r.j,
           count(*)::BIGINT AS v,
           sum(coalesce(r.w, 0))::BIGINT AS w_sum,
           any_value(g.rows) AS rows, any_value(g.cols) AS cols, any_value(g.rule) AS rule
    FROM r JOIN grids g ON r.grid_id = g.grid_id
    WHERE r.i IS NOT NULL AND r.j IS NOT NULL
      AND g.rows > 0 AND g.cols > 0
      AND r.i BETWEEN 1 AND g.rows AND r.j BETWEEN 1 AND g.cols
    GROUP BY r.grid_id, r.i, r.j
),
offs AS (
    SELECT * FROM (VALUES (-1,-1),(-1,0),(-1,1),(0,-1),(0,1),(1,-1),(1,0),(1,1)) t(di, dj)
),
e AS (SELECT DISTINCT * FROM cell_edits WHERE state IS NOT NULL),
merged AS (
    SELECT grid_id, i, j, state, edited_at, edit_id FROM (
        SELECT *, row_number() OVER (PARTITION BY grid_id, i, j ORDER BY edited_at DESC, edit_id DESC) AS rn FROM e
    ) WHERE rn = 1
),
inside AS (
    SELECT m.* FROM merged m JOIN grids g ON m.grid_id = g.grid_id
    WHERE g.rows > 0 AND g.cols > 0 AND m.i BETWEEN 1 AND g.rows AND m.j BETWEEN 1 AND g.cols
)
SELECT grid_id, i, j, 'edit' AS source FROM inside WHERE state = 1
UNION ALL
SELECT c.grid_id, c.i, c.j, 'records' FROM cells c
WHERE NOT EXISTS (SELECT 1 FROM merged m WHERE m.grid_id = c.grid_id AND m.i = c.i AND m.j = c.j)
