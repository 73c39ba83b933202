-- Empty extent positions with at least one neighbouring cell.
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
nc AS (
    SELECT c.grid_id, c.i + o.di AS i, c.j + o.dj AS j, count(*)::BIGINT AS n
    FROM cells c, offs o
    WHERE c.i + o.di BETWEEN 1 AND c.rows AND c.j + o.dj BETWEEN 1 AND c.cols
    GROUP BY 1, 2, 3
)
SELECT nc.grid_id, nc.i, nc.j, nc.n FROM nc
WHERE NOT EXISTS (SELECT 1 FROM cells c WHERE c.grid_id = nc.grid_id AND c.i = nc.i AND c.j = nc.j)
