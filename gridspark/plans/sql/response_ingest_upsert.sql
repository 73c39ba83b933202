-- Timing rows of each request's latest reply, one per block; failures as one status row.
WITH latest AS (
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
)
SELECT request_id, seq, engine, side, init_us, comp_us, tot_us, status, captured_at FROM parsed
