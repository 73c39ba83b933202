WITH readings AS (
    SELECT run_id, min(ts) FILTER (WHERE mark = 0) AS t0, min(ts) FILTER (WHERE mark = 2) AS t2
    FROM run_marks
    GROUP BY run_id
)
SELECT run_id, engine, host, t0 AS started_at, t2 AS ended_at
FROM engine_runs JOIN readings USING (run_id)
WHERE coalesce(t2, (SELECT max(ts) FROM run_marks)) > t0 + INTERVAL 120 SECOND
