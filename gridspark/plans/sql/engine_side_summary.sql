-- Run count, min, max, mean and lower median total time per engine and board size.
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
valid AS (SELECT * FROM timed WHERE tot_us IS NOT NULL AND tot_us >= 0),
med AS (
    SELECT engine, side, tot_us AS median_tot_us FROM (
        SELECT engine, side, tot_us, row_number() OVER (PARTITION BY engine, side ORDER BY tot_us) AS rn,
               count(*) OVER (PARTITION BY engine, side) AS n
        FROM valid
    ) WHERE rn = (n + 1) // 2
)
SELECT v.engine, v.side, count(*)::BIGINT AS runs, min(v.tot_us) AS min_tot_us, max(v.tot_us) AS max_tot_us,
       avg(v.tot_us)::DOUBLE AS mean_tot_us, any_value(m.median_tot_us) AS median_tot_us
FROM valid v JOIN med m USING (engine, side) GROUP BY 1, 2
