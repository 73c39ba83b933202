-- b3s23 run for 2(side-3) passes on each grid's cells inside every 2^p board, p = 3..5.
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
nine AS (
    SELECT * FROM (VALUES (-1,-1,FALSE),(-1,0,FALSE),(-1,1,FALSE),(0,-1,FALSE),(0,0,TRUE),(0,1,FALSE),(1,-1,FALSE),(1,0,FALSE),(1,1,FALSE)) t(di, dj, self)
),
boards AS (
    SELECT c.grid_id, b.p::INTEGER AS p, (2::BIGINT ** b.p)::BIGINT AS side, c.i, c.j
    FROM cells c, range(3, 6) b(p)
    WHERE c.i <= 2::BIGINT ** b.p AND c.j <= 2::BIGINT ** b.p
),
gen(grid_id, p, side, step, i, j) AS (
    SELECT grid_id, p, side, 0, i, j FROM boards
    UNION ALL
    SELECT grid_id, p, side, step + 1, i, j FROM (
        SELECT g.grid_id, g.p, g.side, g.step, g.i + o.di AS i, g.j + o.dj AS j,
               count(*) FILTER (WHERE NOT o.self) AS n, bool_or(o.self) AS occupied
        FROM gen g, nine o
        WHERE g.step < greatest(0, 2 * (g.side - 3))
          AND g.i + o.di BETWEEN 1 AND g.side AND g.j + o.dj BETWEEN 1 AND g.side
        GROUP BY ALL
    ) WHERE n = 3 OR (n = 2 AND occupied)
)
SELECT grid_id, p, side, i, j FROM gen WHERE step = greatest(0, 2 * (side - 3))
