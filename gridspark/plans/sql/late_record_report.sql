-- Per grid and UTC observation day: records, records ingested over an hour late, largest delay.
WITH r AS (SELECT DISTINCT * FROM cell_records WHERE grid_id IS NOT NULL)
SELECT grid_id, (observed_at AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(observed_at) > 3600000000)::BIGINT AS late,
       max((epoch_us(ingested_at) - epoch_us(observed_at)) // 1000000)::BIGINT AS max_delay_s
FROM r GROUP BY 1, 2
