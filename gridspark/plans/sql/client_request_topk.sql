-- Ten clients with most requests, with their well-formed counts.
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
pc AS (
    SELECT client, count(*)::BIGINT AS requests, count(*) FILTER (WHERE status = 'ok')::BIGINT AS ok_requests
    FROM typed WHERE client IS NOT NULL GROUP BY 1
)
SELECT rank::INTEGER AS rank, client, requests, ok_requests FROM (
    SELECT *, row_number() OVER (ORDER BY requests DESC, client COLLATE "C") AS rank FROM pc
) WHERE rank <= 10
