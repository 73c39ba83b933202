-- Per host, sessions split by more than 30 minutes without events.
WITH ev AS (SELECT DISTINCT * FROM log_events WHERE host IS NOT NULL),
o AS (
    SELECT host, ts, event,
           CASE WHEN lag(ts) OVER (PARTITION BY host ORDER BY ts) IS NULL
                  OR epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY host ORDER BY ts)) > 1800000000
                THEN 1 ELSE 0 END AS starts
    FROM ev
),
s AS (SELECT *, sum(starts) OVER (PARTITION BY host ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT host, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE event IN ('job_error', 'spark_error'))::BIGINT AS errors
FROM s GROUP BY host, sid
