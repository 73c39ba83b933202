-- End-to-end outcome of every request.
WITH raw AS (SELECT DISTINCT * FROM gateway_requests),
f AS (
    SELECT raw.*, string_split(line, ',') AS parts,
           CASE WHEN endpoint = 'gateway' THEN 3 ELSE 2 END AS want
    FROM raw
),
s AS (
    SELECT f.*,
           regexp_replace(parts[1], '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS f1,
           regexp_replace(parts[2], '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS f2,
           regexp_replace(parts[3], '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS f3
    FROM f
),
t AS (
    SELECT s.*,
           CASE WHEN endpoint = 'gateway' THEN f1 END AS m,
           CASE WHEN endpoint = 'gateway' THEN f2 ELSE f1 END AS a,
           CASE WHEN endpoint = 'gateway' THEN f3 ELSE f2 END AS b
    FROM s
),
v AS (
    SELECT t.*,
           CASE WHEN regexp_full_match(a, '[+-]?[0-9]+') AND TRY_CAST(a AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(a AS INTEGER) END AS ia,
           CASE WHEN regexp_full_match(b, '[+-]?[0-9]+') AND TRY_CAST(b AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(b AS INTEGER) END AS ib
    FROM t
),
typed AS (
    SELECT request_id, received_at, endpoint, client, line,
           CASE WHEN bad THEN NULL ELSE m END AS mode,
           CASE WHEN bad THEN NULL ELSE ia END AS powmin,
           CASE WHEN bad THEN NULL ELSE ib END AS powmax,
           CASE WHEN bad THEN 'malformed'
                WHEN endpoint = 'gateway' AND m NOT IN ('mpi', 'spark') THEN 'unknown_mode'
                ELSE 'ok' END AS status
    FROM (SELECT v.*, (line IS NULL OR len(parts) <> want OR ia IS NULL OR ib IS NULL) AS bad FROM v)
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
rs AS (
    SELECT request_id, count(*) FILTER (WHERE status = 'ok') AS blocks,
           bool_or(status = 'error') AS err, bool_or(status = 'unparsed') AS unp
    FROM parsed GROUP BY 1
)
SELECT t.request_id, t.status,
       CASE WHEN t.status <> 'ok' THEN 'rejected'
            WHEN rs.blocks > 0 THEN 'answered'
            WHEN rs.err THEN 'engine_error'
            WHEN rs.unp THEN 'unparsed'
            ELSE 'no_reply' END AS outcome,
       coalesce(rs.blocks, 0)::BIGINT AS blocks
FROM typed t LEFT JOIN rs USING (request_id)
