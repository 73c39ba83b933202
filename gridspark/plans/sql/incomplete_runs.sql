-- Runs with missing marks or negative durations.
WITH mk AS (
    SELECT run_id,
           min(ts) FILTER (WHERE mark = 0 AND ts IS NOT NULL) AS t0,
           min(ts) FILTER (WHERE mark = 1 AND ts IS NOT NULL) AS t1,
           min(ts) FILTER (WHERE mark = 2 AND ts IS NOT NULL) AS t2
    FROM run_marks GROUP BY 1
),
dur AS (
    SELECT er.run_id, er.request_id, er.engine, er.side, er.p, mk.t0, mk.t1, mk.t2,
           (epoch_us(mk.t1) - epoch_us(mk.t0))::BIGINT AS init_us,
           (epoch_us(mk.t2) - epoch_us(mk.t1))::BIGINT AS comp_us,
           (epoch_us(mk.t2) - epoch_us(mk.t0))::BIGINT AS tot_us
    FROM engine_runs er LEFT JOIN mk ON mk.run_id = er.run_id
),
timed AS (
    SELECT dur.*,
           CASE WHEN init_us >= 0 AND comp_us >= 0 AND tot_us >= 0 THEN
               (CASE engine WHEN 'spark' THEN '**RESULTADO SPARK**' WHEN 'mpi' THEN '**RESULTADO CORRETO**' END)
               || chr(10) || 'tam=' || side::VARCHAR || '; tempos: init='
               || ((init_us + 500) // 1000 // 1000)::VARCHAR || '.' || lpad((((init_us + 500) // 1000) % 1000)::VARCHAR, 3, '0')
               || ', comp=' || ((comp_us + 500) // 1000 // 1000)::VARCHAR || '.' || lpad((((comp_us + 500) // 1000) % 1000)::VARCHAR, 3, '0')
               || ', tot=' || ((tot_us + 500) // 1000 // 1000)::VARCHAR || '.' || lpad((((tot_us + 500) // 1000) % 1000)::VARCHAR, 3, '0')
           END AS report
    FROM dur
),
f AS (
    SELECT run_id, engine, side,
           list_filter([CASE WHEN t0 IS NULL THEN 0 END, CASE WHEN t1 IS NULL THEN 1 END, CASE WHEN t2 IS NULL THEN 2 END], lambda x: x IS NOT NULL)::INTEGER[] AS missing_marks,
           coalesce(init_us < 0, FALSE) OR coalesce(comp_us < 0, FALSE) OR coalesce(tot_us < 0, FALSE) AS negative
    FROM timed
)
SELECT * FROM f WHERE len(missing_marks) > 0 OR negative
