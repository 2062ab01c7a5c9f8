-- Impact factor of the journal for the exact publication year.
WITH r AS (SELECT uuid, journalAssociation.journal.uuid AS journal_id, coalesce(list_filter(publicationStatuses, lambda x: x.current)[1], publicationStatuses[1]).publicationDate.year AS year
           FROM research_outputs WHERE journalAssociation.journal.uuid IS NOT NULL),
imp AS (SELECT journal_id, year, decimalValue AS impact FROM (SELECT journal_id, year, item_pos, generate_subscripts(metricValues, 1) AS ep, unnest(metricValues) AS mv FROM journal_metrics WHERE year IS NOT NULL) x, LATERAL (SELECT x.mv.decimalValue AS decimalValue) WHERE x.mv.metricId = 'impactFactor' QUALIFY row_number() OVER (PARTITION BY journal_id, year ORDER BY item_pos, ep) = 1)
SELECT r.uuid, r.journal_id, r.year, imp.impact AS impact_factor
FROM r LEFT JOIN imp ON imp.journal_id = r.journal_id AND imp.year = r.year
