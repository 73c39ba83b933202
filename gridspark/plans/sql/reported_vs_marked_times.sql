-- Printed against stopwatch total time per request, engine and size.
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
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY captured_at DESC, response_id DESC) AS rn
        FROM engine_responses
    ) WHERE rn = 1
),
blk AS (
    SELECT latest.*,
           regexp_extract_all(coalesce(report, ''), '(?m)^\*\*RESULTADO (SPARK|CORRETO)\*\*\ntam=([0-9]+); tempos: init=([0-9]+\.[0-9]{3}), comp=([0-9]+\.[0-9]{3}), tot=([0-9]+\.[0-9]{3})$', 1) AS e,
           regexp_extract_all(coalesce(report, ''), '(?m)^\*\*RESULTADO (SPARK|CORRETO)\*\*\ntam=([0-9]+); tempos: init=([0-9]+\.[0-9]{3}), comp=([0-9]+\.[0-9]{3}), tot=([0-9]+\.[0-9]{3})$', 2) AS sz,
           regexp_extract_all(coalesce(report, ''), '(?m)^\*\*RESULTADO (SPARK|CORRETO)\*\*\ntam=([0-9]+); tempos: init=([0-9]+\.[0-9]{3}), comp=([0-9]+\.[0-9]{3}), tot=([0-9]+\.[0-9]{3})$', 3) AS ini,
           regexp_extract_all(coalesce(report, ''), '(?m)^\*\*RESULTADO (SPARK|CORRETO)\*\*\ntam=([0-9]+); tempos: init=([0-9]+\.[0-9]{3}), comp=([0-9]+\.[0-9]{3}), tot=([0-9]+\.[0-9]{3})$', 4) AS cmp,
           regexp_extract_all(coalesce(report, ''), '(?m)^\*\*RESULTADO (SPARK|CORRETO)\*\*\ntam=([0-9]+); tempos: init=([0-9]+\.[0-9]{3}), comp=([0-9]+\.[0-9]{3}), tot=([0-9]+\.[0-9]{3})$', 5) AS tot
    FROM latest
),
parsed AS (
    SELECT b.request_id, b.response_id, b.captured_at, (k - 1)::INTEGER AS seq,
           CASE b.e[k] WHEN 'SPARK' THEN 'spark' ELSE 'mpi' END AS engine,
           b.sz[k]::BIGINT AS side,
           (replace(b.ini[k], '.', '')::BIGINT * 1000) AS init_us,
           (replace(b.cmp[k], '.', '')::BIGINT * 1000) AS comp_us,
           (replace(b.tot[k], '.', '')::BIGINT * 1000) AS tot_us,
           'ok' AS status
    FROM blk b, generate_series(1, len(b.e)) AS g(k)
    WHERE len(b.e) > 0
    UNION ALL
    SELECT request_id, response_id, captured_at, NULL, NULL, NULL, NULL, NULL, NULL,
           CASE WHEN starts_with(report, 'ERRO') OR starts_with(report, 'Modo desconhecido') THEN 'error' ELSE 'unparsed' END
    FROM blk WHERE len(e) = 0
),
rep AS (
    SELECT request_id, engine, side, arg_min(tot_us, seq) AS reported_tot_us
    FROM parsed WHERE status = 'ok' GROUP BY 1, 2, 3
),
mar AS (
    SELECT request_id, engine, side, min(run_id) AS run_id, arg_min(tot_us, run_id) AS marked_tot_us
    FROM timed WHERE request_id IS NOT NULL AND tot_us IS NOT NULL GROUP BY 1, 2, 3
)
SELECT rep.request_id, rep.engine, rep.side, mar.run_id, rep.reported_tot_us, mar.marked_tot_us,
       (rep.reported_tot_us - mar.marked_tot_us)::BIGINT AS diff_us
FROM rep JOIN mar USING (request_id, engine, side)
