-- Bounding box of each grid's records and the smallest 2^p board from the origin holding them.
WITH box AS (
    SELECT grid_id,
           min(i) FILTER (WHERE i IS NOT NULL AND j IS NOT NULL) AS min_i,
           max(i) FILTER (WHERE i IS NOT NULL AND j IS NOT NULL) AS max_i,
           min(j) FILTER (WHERE i IS NOT NULL AND j IS NOT NULL) AS min_j,
           max(j) FILTER (WHERE i IS NOT NULL AND j IS NOT NULL) AS max_j
    FROM cell_records WHERE grid_id IS NOT NULL GROUP BY 1
),
fit AS (
    SELECT box.*, (SELECT min(p) FROM range(0, 63) t(p) WHERE greatest(max_i, max_j) <= (2::HUGEINT ** p)) AS p0
    FROM box
)
SELECT grid_id, min_i, max_i, min_j, max_j,
       CASE WHEN min_i >= 1 AND min_j >= 1 THEN p0 END::INTEGER AS p_fit,
       CASE WHEN min_i >= 1 AND min_j >= 1 AND p0 IS NOT NULL THEN (2::HUGEINT ** p0)::BIGINT END AS side_fit
FROM fit
