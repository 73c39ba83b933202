-- Previous run on the same host and the gap since its submission.
SELECT run_id, host, submitted_at,
       lag(run_id) OVER w AS prev_run_id,
       (epoch_us(submitted_at) - epoch_us(lag(submitted_at) OVER w))::BIGINT AS gap_us
FROM engine_runs
WINDOW w AS (PARTITION BY host ORDER BY submitted_at, run_id)
