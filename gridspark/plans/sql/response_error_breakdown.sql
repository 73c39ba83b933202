-- Failed latest replies per kind, with first and last capture.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY captured_at DESC, response_id DESC) AS rn
        FROM engine_responses
    ) WHERE rn = 1
),
k AS (
    SELECT captured_at,
           CASE WHEN report IS NULL THEN 'null_report'
                WHEN report = '' THEN 'empty'
                WHEN starts_with(report, 'ERRO') THEN
                    CASE WHEN strpos(report, ':') > 0 THEN split_part(report, ':', 1) ELSE split_part(report, chr(10), 1) END
                WHEN starts_with(report, 'Modo desconhecido') THEN 'unknown_mode' END AS kind
    FROM latest
)
SELECT kind, count(*)::BIGINT AS requests, min(captured_at) AS first_at, max(captured_at) AS last_at
FROM k WHERE kind IS NOT NULL GROUP BY 1
