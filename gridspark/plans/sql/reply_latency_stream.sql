WITH asked AS (SELECT DISTINCT request_id, received_at FROM gateway_requests),
answered AS (SELECT request_id, min(captured_at) AS replied_at FROM engine_responses GROUP BY request_id),
clock AS (
    SELECT greatest((SELECT max(received_at) FROM gateway_requests), (SELECT max(captured_at) FROM engine_responses)) AS latest
)
SELECT request_id, received_at, replied_at, date_diff('microsecond', received_at, replied_at) AS latency_us
FROM asked LEFT JOIN answered USING (request_id)
WHERE replied_at IS NOT NULL OR received_at + INTERVAL 300 SECOND < (SELECT latest FROM clock)
