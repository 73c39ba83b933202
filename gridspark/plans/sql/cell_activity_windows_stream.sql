-- Distinct records per grid and UTC hour of observation.
WITH r AS (SELECT DISTINCT * FROM cell_records WHERE grid_id IS NOT NULL)
SELECT grid_id, to_timestamp((epoch_us(observed_at) // 3600000000) * 3600) AS window_start,
       to_timestamp((epoch_us(observed_at) // 3600000000) * 3600 + 3600) AS window_end,
       count(*)::BIGINT AS records
FROM r GROUP BY 1, 2, 3
