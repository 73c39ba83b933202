-- One pass of each grid's own preset (rule stripped and lower-cased); unknown rules give no rows.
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
c2 AS (
    SELECT c.grid_id, c.i, c.j, c.rows, c.cols, p.fill, p.keep
    FROM cells c JOIN rule_presets p ON lower(trim(c.rule)) = p.rule
),
nb AS (
    SELECT c.grid_id, c.i + o.di AS i, c.j + o.dj AS j, count(*) AS n
    FROM c2 c, offs o
    WHERE c.i + o.di BETWEEN 1 AND c.rows AND c.j + o.dj BETWEEN 1 AND c.cols
    GROUP BY 1, 2, 3
),
g AS (SELECT DISTINCT grid_id, fill, keep FROM c2),
pos AS (
    SELECT coalesce(nb.grid_id, c2.grid_id) AS grid_id, coalesce(nb.i, c2.i) AS i, coalesce(nb.j, c2.j) AS j,
           coalesce(nb.n, 0) AS n, c2.i IS NOT NULL AS occupied
    FROM nb FULL OUTER JOIN c2 ON nb.grid_id = c2.grid_id AND nb.i = c2.i AND nb.j = c2.j
)
SELECT pos.grid_id, pos.i, pos.j FROM pos JOIN g USING (grid_id)
WHERE (occupied AND list_contains(g.keep, n::INTEGER)) OR (NOT occupied AND list_contains(g.fill, n::INTEGER))
