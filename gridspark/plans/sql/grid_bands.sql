-- Cells in their owning row band, copied as halo rows into neighbouring bands (7 bands).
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
geo AS (
    SELECT grid_id, i, j, v, rows, cols,
           least(7, rows) AS b, rows // least(7, rows) AS h
    FROM cells
),
owned AS (
    SELECT *, least((i - 1) // h, b - 1) AS own,
           CASE WHEN i > 1 THEN least((i - 2) // h, b - 1) END AS above,
           CASE WHEN i < rows THEN least(i // h, b - 1) END AS below
    FROM geo
),
bands AS (
    SELECT grid_id, i, j, v, own::INTEGER AS band, FALSE AS is_halo FROM owned
    UNION
    SELECT grid_id, i, j, v, above::INTEGER, TRUE FROM owned WHERE above IS NOT NULL AND above <> own
    UNION
    SELECT grid_id, i, j, v, below::INTEGER, TRUE FROM owned WHERE below IS NOT NULL AND below <> own
)
SELECT grid_id, i, j, v, band, is_halo FROM bands
