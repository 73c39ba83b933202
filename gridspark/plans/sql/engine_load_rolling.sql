-- Runs per engine and UTC hour with the trailing 24-hour total.
WITH h AS (
    SELECT engine, epoch_us(submitted_at) // 3600000000 AS hour_no, count(*) AS runs FROM engine_runs GROUP BY 1, 2
)
SELECT a.engine, to_timestamp(a.hour_no * 3600) AS hour_start, a.runs::BIGINT AS runs,
       (SELECT sum(b.runs) FROM h b WHERE b.engine = a.engine AND b.hour_no BETWEEN a.hour_no - 23 AND a.hour_no)::BIGINT AS runs_24h
FROM h a
