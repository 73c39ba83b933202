-- Smallest q in 1..8 whose b3s23 state equals the starting cells, per grid.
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
s0 AS (SELECT grid_id, i, j, rows, cols FROM cells),
s1_n AS (
    SELECT s.grid_id, s.i + o.di AS i, s.j + o.dj AS j, count(*) AS n, any_value(s.rows) AS rows, any_value(s.cols) AS cols
    FROM s0 s, offs o
    WHERE s.i + o.di BETWEEN 1 AND s.rows AND s.j + o.dj BETWEEN 1 AND s.cols
    GROUP BY 1, 2, 3
),
s1_pos AS (
    SELECT coalesce(p.grid_id, c.grid_id) AS grid_id, coalesce(p.i, c.i) AS i, coalesce(p.j, c.j) AS j,
           coalesce(p.n, 0) AS n, c.i IS NOT NULL AS occupied,
           coalesce(p.rows, c.rows) AS rows, coalesce(p.cols, c.cols) AS cols
    FROM s1_n p FULL OUTER JOIN s0 c ON p.grid_id = c.grid_id AND p.i = c.i AND p.j = c.j
),
s1 AS (
    SELECT grid_id, i, j, rows, cols FROM s1_pos
    WHERE (occupied AND n IN (2, 3)) OR (NOT occupied AND n IN (3))
),
s2_n AS (
    SELECT s.grid_id, s.i + o.di AS i, s.j + o.dj AS j, count(*) AS n, any_value(s.rows) AS rows, any_value(s.cols) AS cols
    FROM s1 s, offs o
    WHERE s.i + o.di BETWEEN 1 AND s.rows AND s.j + o.dj BETWEEN 1 AND s.cols
    GROUP BY 1, 2, 3
),
s2_pos AS (
    SELECT coalesce(p.grid_id, c.grid_id) AS grid_id, coalesce(p.i, c.i) AS i, coalesce(p.j, c.j) AS j,
           coalesce(p.n, 0) AS n, c.i IS NOT NULL AS occupied,
           coalesce(p.rows, c.rows) AS rows, coalesce(p.cols, c.cols) AS cols
    FROM s2_n p FULL OUTER JOIN s1 c ON p.grid_id = c.grid_id AND p.i = c.i AND p.j = c.j
),
s2 AS (
    SELECT grid_id, i, j, rows, cols FROM s2_pos
    WHERE (occupied AND n IN (2, 3)) OR (NOT occupied AND n IN (3))
),
s3_n AS (
    SELECT s.grid_id, s.i + o.di AS i, s.j + o.dj AS j, count(*) AS n, any_value(s.rows) AS rows, any_value(s.cols) AS cols
    FROM s2 s, offs o
    WHERE s.i + o.di BETWEEN 1 AND s.rows AND s.j + o.dj BETWEEN 1 AND s.cols
    GROUP BY 1, 2, 3
),
s3_pos AS (
    SELECT coalesce(p.grid_id, c.grid_id) AS grid_id, coalesce(p.i, c.i) AS i, coalesce(p.j, c.j) AS j,
           coalesce(p.n, 0) AS n, c.i IS NOT NULL AS occupied,
           coalesce(p.rows, c.rows) AS rows, coalesce(p.cols, c.cols) AS cols
    FROM s3_n p FULL OUTER JOIN s2 c ON p.grid_id = c.grid_id AND p.i = c.i AND p.j = c.j
),
s3 AS (
    SELECT grid_id, i, j, rows, cols FROM s3_pos
    WHERE (occupied AND n IN (2, 3)) OR (NOT occupied AND n IN (3))
),
s4_n AS (
    SELECT s.grid_id, s.i + o.di AS i, s.j + o.dj AS j, count(*) AS n, any_value(s.rows) AS rows, any_value(s.cols) AS cols
    FROM s3 s, offs o
    WHERE s.i + o.di BETWEEN 1 AND s.rows AND s.j + o.dj BETWEEN 1 AND s.cols
    GROUP BY 1, 2, 3
),
s4_pos AS (
    SELECT coalesce(p.grid_id, c.grid_id) AS grid_id, coalesce(p.i, c.i) AS i, coalesce(p.j, c.j) AS j,
           coalesce(p.n, 0) AS n, c.i IS NOT NULL AS occupied,
           coalesce(p.rows, c.rows) AS rows, coalesce(p.cols, c.cols) AS cols
    FROM s4_n p FULL OUTER JOIN s3 c ON p.grid_id = c.grid_id AND p.i = c.i AND p.j = c.j
),
s4 AS (
    SELECT grid_id, i, j, rows, cols FROM s4_pos
    WHERE (occupied AND n IN (2, 3)) OR (NOT occupied AND n IN (3))
),
s5_n AS (
    SELECT s.grid_id, s.i + o.di AS i, s.j + o.dj AS j, count(*) AS n, any_value(s.rows) AS rows, any_value(s.cols) AS cols
    FROM s4 s, offs o
    WHERE s.i + o.di BETWEEN 1 AND s.rows AND s.j + o.dj BETWEEN 1 AND s.cols
    GROUP BY 1, 2, 3
),
s5_pos AS (
    SELECT coalesce(p.grid_id, c.grid_id) AS grid_id, coalesce(p.i, c.i) AS i, coalesce(p.j, c.j) AS j,
           coalesce(p.n, 0) AS n, c.i IS NOT NULL AS occupied,
           coalesce(p.rows, c.rows) AS rows, coalesce(p.cols, c.cols) AS cols
    FROM s5_n p FULL OUTER JOIN s4 c ON p.grid_id = c.grid_id AND p.i = c.i AND p.j = c.j
),
s5 AS (
    SELECT grid_id, i, j, rows, cols FROM s5_pos
    WHERE (occupied AND n IN (2, 3)) OR (NOT occupied AND n IN (3))
),
s6_n AS (
    SELECT s.grid_id, s.i + o.di AS i, s.j + o.dj AS j, count(*) AS n, any_value(s.rows) AS rows, any_value(s.cols) AS cols
    FROM s5 s, offs o
    WHERE s.i + o.di BETWEEN 1 AND s.rows AND s.j + o.dj BETWEEN 1 AND s.cols
    GROUP BY 1, 2, 3
),
s6_pos AS (
    SELECT coalesce(p.grid_id, c.grid_id) AS grid_id, coalesce(p.i, c.i) AS i, coalesce(p.j, c.j) AS j,
           coalesce(p.n, 0) AS n, c.i IS NOT NULL AS occupied,
           coalesce(p.rows, c.rows) AS rows, coalesce(p.cols, c.cols) AS cols
    FROM s6_n p FULL OUTER JOIN s5 c ON p.grid_id = c.grid_id AND p.i = c.i AND p.j = c.j
),
s6 AS (
    SELECT grid_id, i, j, rows, cols FROM s6_pos
    WHERE (occupied AND n IN (2, 3)) OR (NOT occupied AND n IN (3))
),
s7_n AS (
    SELECT s.grid_id, s.i + o.di AS i, s.j + o.dj AS j, count(*) AS n, any_value(s.rows) AS rows, any_value(s.cols) AS cols
    FROM s6 s, offs o
    WHERE s.i + o.di BETWEEN 1 AND s.rows AND s.j + o.dj BETWEEN 1 AND s.cols
    GROUP BY 1, 2, 3
),
s7_pos AS (
    SELECT coalesce(p.grid_id, c.grid_id) AS grid_id, coalesce(p.i, c.i) AS i, coalesce(p.j, c.j) AS j,
           coalesce(p.n, 0) AS n, c.i IS NOT NULL AS occupied,
           coalesce(p.rows, c.rows) AS rows, coalesce(p.cols, c.cols) AS cols
    FROM s7_n p FULL OUTER JOIN s6 c ON p.grid_id = c.grid_id AND p.i = c.i AND p.j = c.j
),
s7 AS (
    SELECT grid_id, i, j, rows, cols FROM s7_pos
    WHERE (occupied AND n IN (2, 3)) OR (NOT occupied AND n IN (3))
),
s8_n AS (
    SELECT s.grid_id, s.i + o.di AS i, s.j + o.dj AS j, count(*) AS n, any_value(s.rows) AS rows, any_value(s.cols) AS cols
    FROM s7 s, offs o
    WHERE s.i + o.di BETWEEN 1 AND s.rows AND s.j + o.dj BETWEEN 1 AND s.cols
    GROUP BY 1, 2, 3
),
s8_pos AS (
    SELECT coalesce(p.grid_id, c.grid_id) AS grid_id, coalesce(p.i, c.i) AS i, coalesce(p.j, c.j) AS j,
           coalesce(p.n, 0) AS n, c.i IS NOT NULL AS occupied,
           coalesce(p.rows, c.rows) AS rows, coalesce(p.cols, c.cols) AS cols
    FROM s8_n p FULL OUTER JOIN s7 c ON p.grid_id = c.grid_id AND p.i = c.i AND p.j = c.j
),
s8 AS (
    SELECT grid_id, i, j, rows, cols FROM s8_pos
    WHERE (occupied AND n IN (2, 3)) OR (NOT occupied AND n IN (3))
),
d AS (
SELECT g.grid_id, 1 AS q,
       (SELECT count(*) FROM ((SELECT i, j FROM s0 WHERE grid_id = g.grid_id EXCEPT SELECT i, j FROM s1 WHERE grid_id = g.grid_id)
        UNION ALL (SELECT i, j FROM s1 WHERE grid_id = g.grid_id EXCEPT SELECT i, j FROM s0 WHERE grid_id = g.grid_id))) AS diff
FROM (SELECT DISTINCT grid_id FROM cells) g
UNION ALL
SELECT g.grid_id, 2 AS q,
       (SELECT count(*) FROM ((SELECT i, j FROM s0 WHERE grid_id = g.grid_id EXCEPT SELECT i, j FROM s2 WHERE grid_id = g.grid_id)
        UNION ALL (SELECT i, j FROM s2 WHERE grid_id = g.grid_id EXCEPT SELECT i, j FROM s0 WHERE grid_id = g.grid_id))) AS diff
FROM (SELECT DISTINCT grid_id FROM cells) g
UNION ALL
SELECT g.grid_id, 3 AS q,
       (SELECT count(*) FROM ((SELECT i, j FROM s0 WHERE grid_id = g.grid_id EXCEPT SELECT i, j FROM s3 WHERE grid_id = g.grid_id)
        UNION ALL (SELECT i, j FROM s3 WHERE grid_id = g.grid_id EXCEPT SELECT i, j FROM s0 WHERE grid_id = g.grid_id))) AS diff
FROM (SELECT DISTINCT grid_id FROM cells) g
UNION ALL
SELECT g.grid_id, 4 AS q,
       (SELECT count(*) FROM ((SELECT i, j FROM s0 WHERE grid_id = g.grid_id EXCEPT SELECT i, j FROM s4 WHERE grid_id = g.grid_id)
        UNION ALL (SELECT i, j FROM s4 WHERE grid_id = g.grid_id EXCEPT SELECT i, j FROM s0 WHERE grid_id = g.grid_id))) AS diff
FROM (SELECT DISTINCT grid_id FROM cells) g
UNION ALL
SELECT g.grid_id, 5 AS q,
       (SELECT count(*) FROM ((SELECT i, j FROM s0 WHERE grid_id = g.grid_id EXCEPT SELECT i, j FROM s5 WHERE grid_id = g.grid_id)
        UNION ALL (SELECT i, j FROM s5 WHERE grid_id = g.grid_id EXCEPT SELECT i, j FROM s0 WHERE grid_id = g.grid_id))) AS diff
FROM (SELECT DISTINCT grid_id FROM cells) g
UNION ALL
SELECT g.grid_id, 6 AS q,
       (SELECT count(*) FROM ((SELECT i, j FROM s0 WHERE grid_id = g.grid_id EXCEPT SELECT i, j FROM s6 WHERE grid_id = g.grid_id)
        UNION ALL (SELECT i, j FROM s6 WHERE grid_id = g.grid_id EXCEPT SELECT i, j FROM s0 WHERE grid_id = g.grid_id))) AS diff
FROM (SELECT DISTINCT grid_id FROM cells) g
UNION ALL
SELECT g.grid_id, 7 AS q,
       (SELECT count(*) FROM ((SELECT i, j FROM s0 WHERE grid_id = g.grid_id EXCEPT SELECT i, j FROM s7 WHERE grid_id = g.grid_id)
        UNION ALL (SELECT i, j FROM s7 WHERE grid_id = g.grid_id EXCEPT SELECT i, j FROM s0 WHERE grid_id = g.grid_id))) AS diff
FROM (SELECT DISTINCT grid_id FROM cells) g
UNION ALL
SELECT g.grid_id, 8 AS q,
       (SELECT count(*) FROM ((SELECT i, j FROM s0 WHERE grid_id = g.grid_id EXCEPT SELECT i, j FROM s8 WHERE grid_id = g.grid_id)
        UNION ALL (SELECT i, j FROM s8 WHERE grid_id = g.grid_id EXCEPT SELECT i, j FROM s0 WHERE grid_id = g.grid_id))) AS diff
FROM (SELECT DISTINCT grid_id FROM cells) g
)
SELECT grid_id, min(q) FILTER (WHERE diff = 0)::INTEGER AS period, (min(q) FILTER (WHERE diff = 0) = 1) AS still
FROM d GROUP BY 1
