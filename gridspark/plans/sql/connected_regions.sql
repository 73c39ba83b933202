-- Regions of 8-adjacent cells by minimum-label propagation: each cell labelled with its region's row-major first cell.
WITH RECURSIVE r AS (SELECT DISTINCT * FROM cell_records),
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
lab(grid_id, i, j, l) USING KEY (grid_id, i, j) AS (
    SELECT grid_id, i, j, i * 4294967296 + j FROM cells
    UNION
    SELECT c.grid_id, c.i, c.j, p.l
    FROM (
        SELECT n.grid_id, n.i + o.di AS i, n.j + o.dj AS j, min(n.l) AS l
        FROM lab n, offs o GROUP BY ALL
    ) p
    JOIN recurring.lab c ON c.grid_id = p.grid_id AND c.i = p.i AND c.j = p.j
    WHERE p.l < c.l
)
SELECT grid_id, i, j, (l // 4294967296)::BIGINT AS region_i, (l % 4294967296)::BIGINT AS region_j FROM lab
