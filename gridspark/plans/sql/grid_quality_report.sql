-- Per grid: raw rows, distinct records, repeats, null coordinates, outside records, valid records and cells.
WITH raw AS (SELECT grid_id, count(*) AS raw_rows FROM cell_records WHERE grid_id IS NOT NULL GROUP BY 1),
r AS (SELECT DISTINCT * FROM cell_records WHERE grid_id IS NOT NULL),
k AS (
    SELECT r.*, g.grid_id IS NOT NULL AS in_catalog,
           (r.i IS NULL OR r.j IS NULL) AS null_coord,
           (r.i IS NOT NULL AND r.j IS NOT NULL AND NOT coalesce(g.rows > 0 AND g.cols > 0 AND r.i BETWEEN 1 AND g.rows AND r.j BETWEEN 1 AND g.cols, FALSE)) AS outside
    FROM r LEFT JOIN grids g ON r.grid_id = g.grid_id
),
agg AS (
    SELECT grid_id, count(*) AS records, count(*) FILTER (WHERE null_coord) AS null_coord,
           count(*) FILTER (WHERE outside) AS outside, bool_or(in_catalog) AS in_catalog,
           count(DISTINCT (i, j)) FILTER (WHERE NOT null_coord AND NOT outside) AS cells
    FROM k GROUP BY 1
)
SELECT a.grid_id, raw.raw_rows::BIGINT AS raw_rows, a.records::BIGINT AS records, (raw.raw_rows - a.records)::BIGINT AS repeated,
       a.null_coord::BIGINT AS null_coord, a.outside::BIGINT AS outside,
       (a.records - a.null_coord - a.outside)::BIGINT AS valid, a.cells::BIGINT AS cells, a.in_catalog
FROM agg a JOIN raw USING (grid_id)
