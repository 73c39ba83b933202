-- Usual time of either engine over the sizes of each valid request, and the faster engine.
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
mk AS (
    SELECT run_id, min(ts) FILTER (WHERE mark = 0) AS t0, min(ts) FILTER (WHERE mark = 2) AS t2 FROM run_marks GROUP BY 1
),
ranked AS (
    SELECT engine, p, epoch_us(t2) - epoch_us(t0) AS us,
           row_number() OVER (PARTITION BY engine, p ORDER BY epoch_us(t2) - epoch_us(t0)) AS rn,
           count(*) OVER (PARTITION BY engine, p) AS n
    FROM engine_runs JOIN mk USING (run_id) WHERE t2 >= t0
),
usual AS (SELECT engine, p, us FROM ranked WHERE rn = (n + 1) // 2),
ok AS (
    SELECT request_id, powmin, powmax, greatest(powmax::BIGINT - powmin + 1, 0) AS sizes,
           CASE endpoint WHEN 'gateway' THEN mode WHEN 'spark_service' THEN 'spark' WHEN 'mpi_wrapper' THEN 'mpi' END AS engine
    FROM typed WHERE status = 'ok'
),
sums AS (
    SELECT ok.request_id, any_value(ok.engine) AS engine, any_value(sizes) AS sizes,
           CASE WHEN count(*) FILTER (WHERE u.engine = 'spark') = any_value(sizes)
                THEN coalesce(sum(us) FILTER (WHERE u.engine = 'spark'), 0) END::BIGINT AS spark_us,
           CASE WHEN count(*) FILTER (WHERE u.engine = 'mpi') = any_value(sizes)
                THEN coalesce(sum(us) FILTER (WHERE u.engine = 'mpi'), 0) END::BIGINT AS mpi_us
    FROM ok LEFT JOIN usual u ON u.p BETWEEN ok.powmin AND ok.powmax
    GROUP BY 1
)
SELECT request_id, engine, sizes, spark_us, mpi_us,
       CASE WHEN spark_us < mpi_us THEN 'spark' WHEN mpi_us < spark_us THEN 'mpi' END AS faster
FROM sums
