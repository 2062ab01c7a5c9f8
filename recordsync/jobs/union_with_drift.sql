-- Columns present only in the snapshot or only in the enriched delta.
WITH s AS (SELECT column_name FROM (DESCRIBE SELECT * EXCLUDE (authors) FROM base_snapshot)),
d(column_name) AS (VALUES ('uuid'), ('systemId'), ('changeType'), ('subtype'), ('title'), ('scopus_id'), ('status'), ('statusYear'), ('statusMonth'), ('doi'), ('journal_id'), ('publisher_name'), ('event_title'), ('journal_impact_factor'))
SELECT column_name, 'snapshot' AS side FROM s WHERE lower(column_name) NOT IN (SELECT lower(column_name) FROM d)
UNION ALL
SELECT column_name, 'delta' FROM d WHERE lower(column_name) NOT IN (SELECT lower(column_name) FROM s)
