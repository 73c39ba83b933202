-- Own value and summed neighbour values of every position of each grid with cells.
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
g AS (SELECT DISTINCT grid_id, rows, cols FROM cells),
pos AS (
    SELECT g.grid_id, ri.i, cj.j
    FROM g, generate_series(1, g.rows) AS ri(i), generate_series(1, g.cols) AS cj(j)
),
sums AS (
    SELECT c.grid_id, c.i + o.di AS i, c.j + o.dj AS j, sum(c.v) AS s
    FROM cells c, offs o GROUP BY 1, 2, 3
)
SELECT pos.grid_id, pos.i::BIGINT AS i, pos.j::BIGINT AS j,
       coalesce(c.v, 0)::BIGINT AS v, coalesce(s.s, 0)::BIGINT AS s
FROM pos
LEFT JOIN cells c ON c.grid_id = pos.grid_id AND c.i = pos.i AND c.j = pos.j
LEFT JOIN sums s ON s.grid_id = pos.grid_id AND s.i = pos.i AND s.j = pos.j
