-- Per catalogue grid: the preset its rule resolves to and the sorted list of problems.
WITH g AS (
    SELECT grids.*, p.rule AS rule_clean FROM grids LEFT JOIN rule_presets p ON lower(trim(grids.rule)) = p.rule
)
SELECT grid_id, rule_clean,
       list_sort(list_filter([
           CASE WHEN rows IS NULL THEN 'null_rows' END,
           CASE WHEN cols IS NULL THEN 'null_cols' END,
           CASE WHEN rows <= 0 OR cols <= 0 THEN 'bad_extent' END,
           CASE WHEN rule IS NULL OR rule_clean IS NULL THEN 'unknown_rule' END,
           CASE WHEN rule_clean IS NOT NULL AND rule <> rule_clean THEN 'noncanonical_rule' END
       ], lambda x: x IS NOT NULL)) AS issues
FROM g
