-- Sums of v within 16 rows and columns of each cell, and how far they exceed the grid's average.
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
totals AS (
    SELECT grid_id, any_value(rows)::DOUBLE * any_value(cols) AS n, sum(v)::DOUBLE AS t, sum(v * v)::DOUBLE AS q
    FROM cells GROUP BY grid_id
),
sums AS (
    SELECT a.grid_id, a.i, a.j, sum(b.v)::BIGINT AS s,
           any_value((least(a.i + 16, a.rows) - greatest(a.i - 16, 1) + 1)
                     * (least(a.j + 16, a.cols) - greatest(a.j - 16, 1) + 1))::BIGINT AS w
    FROM cells a JOIN cells b
      ON a.grid_id = b.grid_id AND b.i BETWEEN a.i - 16 AND a.i + 16 AND b.j BETWEEN a.j - 16 AND a.j + 16
    GROUP BY a.grid_id, a.i, a.j
)
SELECT grid_id, i::BIGINT AS i, j::BIGINT AS j, w, s,
       CASE WHEN w < n AND n * q > t * t THEN (n * s - w * t) / sqrt((n * q - t * t) * w * (n - w) / (n - 1)) END AS z
FROM sums JOIN totals USING (grid_id)
