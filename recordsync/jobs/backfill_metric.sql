-- Snapshot impact factors, missing ones filled from the exact-year metric.
WITH imp AS (SELECT journal_id, year, decimalValue AS impact FROM (SELECT journal_id, year, item_pos, generate_subscripts(metricValues, 1) AS ep, unnest(metricValues) AS mv FROM journal_metrics WHERE year IS NOT NULL) x, LATERAL (SELECT x.mv.decimalValue AS decimalValue) WHERE x.mv.metricId = 'impactFactor' QUALIFY row_number() OVER (PARTITION BY journal_id, year ORDER BY item_pos, ep) = 1)
SELECT b.uuid, b.journal_id, b.statusYear, coalesce(b.journal_impact_factor, imp.impact) AS impact_factor
FROM base_snapshot b LEFT JOIN imp ON imp.journal_id = b.journal_id AND imp.year = b.statusYear
