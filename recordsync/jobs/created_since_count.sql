-- Entities created after 2026-07-01 00:00 UTC per kind.
WITH e AS (SELECT 'person' AS entity, uuid, createdDate FROM persons
           UNION ALL SELECT kind, uuid, createdDate FROM venues
           UNION ALL SELECT kind || '_organisation', uuid, createdDate FROM organisations),
k(entity) AS (VALUES ('person'), ('publisher'), ('event'), ('internal_organisation'), ('external_organisation'))
SELECT k.entity, count(e.uuid) AS n
FROM k LEFT JOIN e ON e.entity = k.entity AND e.createdDate > TIMESTAMPTZ '2026-07-01 00:00:00+00'
GROUP BY k.entity
