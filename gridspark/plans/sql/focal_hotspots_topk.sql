-- Per grid the ten positions with the largest neighbour sum.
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
sums AS (
    SELECT c.grid_id, c.i + o.di AS i, c.j + o.dj AS j, sum(c.v)::BIGINT AS s, any_value(c.rows) AS rows, any_value(c.cols) AS cols
    FROM cells c, offs o GROUP BY 1, 2, 3
),
ranked AS (
    SELECT s.grid_id, s.i, s.j, coalesce(c.v, 0)::BIGINT AS v, s.s,
           row_number() OVER (PARTITION BY s.grid_id ORDER BY s.s DESC, s.i, s.j) AS rank
    FROM sums s LEFT JOIN cells c ON c.grid_id = s.grid_id AND c.i = s.i AND c.j = s.j
    WHERE s.i BETWEEN 1 AND s.rows AND s.j BETWEEN 1 AND s.cols AND s.s > 0
)
SELECT grid_id, rank::INTEGER AS rank, i, j, v, s FROM ranked WHERE rank <= 10
