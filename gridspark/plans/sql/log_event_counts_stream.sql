-- Distinct events and hosts per event type and five-minute UTC window.
WITH ev AS (SELECT DISTINCT * FROM log_events)
SELECT event, to_timestamp((epoch_us(ts) // 300000000) * 300) AS window_start,
       to_timestamp((epoch_us(ts) // 300000000) * 300 + 300) AS window_end,
       count(*)::BIGINT AS events, count(DISTINCT host)::BIGINT AS hosts
FROM ev GROUP BY 1, 2, 3
