-- Valid distinct records per cell of each grid's extent: record count and summed weight.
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
)
SELECT grid_id, i, j, v, w_sum FROM cells
