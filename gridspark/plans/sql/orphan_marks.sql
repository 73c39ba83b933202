-- Distinct marks of unknown runs or with a bad mark number.
WITH m AS (SELECT DISTINCT * FROM run_marks)
SELECT m.run_id, m.mark, m.ts, m.host,
       CASE WHEN er.run_id IS NULL THEN 'unknown_run' ELSE 'bad_mark' END AS reason
FROM m LEFT JOIN (SELECT DISTINCT run_id FROM engine_runs) er ON er.run_id = m.run_id
WHERE er.run_id IS NULL OR m.mark NOT IN (0, 1, 2)
