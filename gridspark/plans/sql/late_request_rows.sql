-- Requests logged more than 60 seconds after receipt.
WITH raw AS (SELECT DISTINCT * FROM gateway_requests)
SELECT request_id, received_at, logged_at, gateway_host,
       ((epoch_us(logged_at) - epoch_us(received_at)) // 1000000)::BIGINT AS delay_s
FROM raw WHERE epoch_us(logged_at) - epoch_us(received_at) > 60000000
