-- Changed research outputs, normalised, with venues and yearly impact factor.
WITH c AS (SELECT * FROM (SELECT uuid, changeType, familySystemName, version, seq FROM change_log WHERE familySystemName IN ('ResearchOutput') QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY seq DESC) = 1) WHERE changeType IS DISTINCT FROM 'DELETE'),
r AS (SELECT r.*, c.changeType, coalesce(list_filter(publicationStatuses, lambda x: x.current)[1], publicationStatuses[1]) AS st,
             list_filter(list_transform(electronicVersions, lambda e: e.doi), lambda d: d IS NOT NULL AND regexp_replace(d, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '') AS dl
      FROM research_outputs r JOIN c USING (uuid)),
pub AS (SELECT uuid, name FROM venues WHERE kind = 'publisher'),
ev AS (SELECT uuid, title['en_GB'] AS t FROM venues WHERE kind = 'event'),
imp AS (SELECT journal_id, year, decimalValue AS impact FROM (SELECT journal_id, year, item_pos, generate_subscripts(metricValues, 1) AS ep, unnest(metricValues) AS mv FROM journal_metrics WHERE year IS NOT NULL) x, LATERAL (SELECT x.mv.decimalValue AS decimalValue) WHERE x.mv.metricId = 'impactFactor' QUALIFY row_number() OVER (PARTITION BY journal_id, year ORDER BY item_pos, ep) = 1)
SELECT r.uuid, r.systemId, r.changeType, r.type.term['en_GB'] AS subtype, r.title.value AS title,
       list_filter(r.identifiers, lambda x: x.idSource = 'Scopus')[1].value AS scopus_id,
       r.st.publicationStatus.term['en_GB'] AS status, r.st.publicationDate.year AS statusYear,
       r.st.publicationDate.month AS statusMonth,
       nullif(array_to_string(list_filter(r.dl, lambda x, i: list_position(r.dl, x) = i), '; '), '') AS doi,
       r.journalAssociation.journal.uuid AS journal_id, pub.name AS publisher_name, ev.t AS event_title,
       imp.impact AS journal_impact_factor
FROM r LEFT JOIN pub ON pub.uuid = r.publisher.uuid LEFT JOIN ev ON ev.uuid = r.event.uuid
LEFT JOIN imp ON imp.journal_id = r.journalAssociation.journal.uuid AND imp.year = r.st.publicationDate.year
