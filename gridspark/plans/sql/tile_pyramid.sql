-- Cells and record counts per power-of-two tile for zoom levels 0..6.
WITH r AS (SELECT DISTINCT * FROM cell_records),
cells AS (
    SELECT r.grid_id, r.i, r.j, count(*)::BIGINT AS v
    FROM r JOIN grids g ON r.grid_id = g.grid_id
    WHERE r.i IS NOT NULL AND r.j IS NOT NULL
      AND g.rows > 0 AND g.cols > 0
      AND r.i BETWEEN 1 AND g.rows AND r.j BETWEEN 1 AND g.cols
    GROUP BY r.grid_id, r.i, r.j
),
lv AS (SELECT level::INTEGER AS level, (2::BIGINT ** level)::BIGINT AS side FROM range(0, 7) t(level))
SELECT c.grid_id, lv.level, lv.side AS tile_side,
       ((c.i - 1) // lv.side)::BIGINT AS tile_i, ((c.j - 1) // lv.side)::BIGINT AS tile_j,
       count(*)::BIGINT AS cells, sum(c.v)::BIGINT AS total
FROM cells c, lv
GROUP BY 1, 2, 3, 4, 5
