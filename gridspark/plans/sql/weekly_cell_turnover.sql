-- Active, appeared and vanished cells per grid and week, from each grid's first to last active week.
WITH act AS (
    SELECT DISTINCT r.grid_id, r.i, r.j, (epoch_us(r.observed_at) // 1000000 - 345600) // 604800 AS wk
    FROM cell_records r JOIN grids g ON r.grid_id = g.grid_id
    WHERE g.rows > 0 AND g.cols > 0 AND r.i BETWEEN 1 AND g.rows AND r.j BETWEEN 1 AND g.cols AND r.observed_at IS NOT NULL
),
weeks AS (SELECT grid_id, unnest(range(min(wk), max(wk) + 1)) AS wk FROM act GROUP BY 1),
now AS (
    SELECT a.grid_id, a.wk, count(*) AS active, count(*) FILTER (WHERE b.wk IS NULL) AS appeared
    FROM act a LEFT JOIN act b ON b.grid_id = a.grid_id AND b.i = a.i AND b.j = a.j AND b.wk = a.wk - 1
    GROUP BY 1, 2
),
gone AS (
    SELECT a.grid_id, a.wk + 1 AS wk, count(*) AS vanished
    FROM act a LEFT JOIN act b ON b.grid_id = a.grid_id AND b.i = a.i AND b.j = a.j AND b.wk = a.wk + 1
    WHERE b.wk IS NULL GROUP BY 1, 2
)
SELECT w.grid_id, to_timestamp(w.wk * 604800 + 345600) AS week_start,
       coalesce(active, 0)::BIGINT AS active, coalesce(appeared, 0)::BIGINT AS appeared, coalesce(vanished, 0)::BIGINT AS vanished
FROM weeks w LEFT JOIN now USING (grid_id, wk) LEFT JOIN gone USING (grid_id, wk)
