-- Runs going per engine and UTC hour: how many, the most at one moment, and the time with any.
WITH mk AS (
    SELECT run_id, epoch_us(min(ts) FILTER (WHERE mark = 0)) AS t0, epoch_us(min(ts) FILTER (WHERE mark = 2)) AS t2
    FROM run_marks GROUP BY 1
),
parts AS (
    SELECT engine, h, greatest(t0, h * 3600000000) AS a, least(t2, (h + 1) * 3600000000) AS b
    FROM (
        SELECT engine, t0, t2, unnest(range(t0 // 3600000000, (t2 - 1) // 3600000000 + 1)) AS h
        FROM engine_runs JOIN mk USING (run_id) WHERE t2 > t0
    )
),
edges AS (SELECT engine, h, a AS m FROM parts UNION SELECT engine, h, b FROM parts),
spans AS (SELECT *, lead(m) OVER (PARTITION BY engine, h ORDER BY m) - m AS lasts FROM edges),
going AS (
    SELECT s.engine, s.h, s.m, any_value(s.lasts) AS lasts, count(*) AS n
    FROM spans s JOIN parts p ON p.engine = s.engine AND p.h = s.h AND p.a <= s.m AND s.m < p.b
    GROUP BY 1, 2, 3
)
SELECT g.engine, to_timestamp(g.h * 3600) AS hour_start,
       (SELECT count(*) FROM parts p WHERE p.engine = g.engine AND p.h = g.h)::BIGINT AS runs,
       max(n)::BIGINT AS peak, sum(lasts)::BIGINT AS busy_us
FROM going g GROUP BY g.engine, g.h
