-- Cells and record counts of each grid's raw data inside [1, 2^p]^2, p = 3..7.
WITH r AS (SELECT DISTINCT * FROM cell_records),
raw_cells AS (
    SELECT grid_id, i, j, count(*) AS v FROM r
    WHERE grid_id IS NOT NULL AND i IS NOT NULL AND j IS NOT NULL GROUP BY 1, 2, 3
),
ps AS (SELECT p::INTEGER AS p, (2::BIGINT ** p)::BIGINT AS side FROM range(3, 8) t(p))
SELECT c.grid_id, ps.p, ps.side, count(*)::BIGINT AS cells, sum(c.v)::BIGINT AS total
FROM raw_cells c, ps
WHERE c.i BETWEEN 1 AND ps.side AND c.j BETWEEN 1 AND ps.side
GROUP BY 1, 2, 3
