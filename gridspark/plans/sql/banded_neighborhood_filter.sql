-- One b3s23 pass, labelled with the band owning each resulting row (7 bands).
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
s0 AS (SELECT grid_id, i, j, rows, cols FROM cells),
s1_n AS (
    SELECT s.grid_id, s.i + o.di AS i, s.j + o.dj AS j, count(*) AS n, any_value(s.rows) AS rows, any_value(s.cols) AS cols
    FROM s0 s, offs o
    WHERE s.i + o.di BETWEEN 1 AND s.rows AND s.j + o.dj BETWEEN 1 AND s.cols
    GROUP BY 1, 2, 3
),
s1_pos AS (
    SELECT coalesce(p.grid_id, c.grid_id) AS grid_id, coalesce(p.i, c.i) AS i, coalesce(p.j, c.j) AS j,
           coalesce(p.n, 0) AS n, c.i IS NOT NULL AS occupied,
           coalesce(p.rows, c.rows) AS rows, coalesce(p.cols, c.cols) AS cols
    FROM s1_n p FULL OUTER JOIN s0 c ON p.grid_id = c.grid_id AND p.i = c.i AND p.j = c.j
),
s1 AS (
    SELECT grid_id, i, j, rows, cols FROM s1_pos
    WHERE (occupied AND n IN (2, 3)) OR (NOT occupied AND n IN (3))
)
SELECT grid_id, i, j, least((i - 1) // (rows // least(7, rows)), least(7, rows) - 1)::INTEGER AS band FROM s1
