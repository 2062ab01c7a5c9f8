-- Dimension keys created after 2026-07-01 00:00 UTC.
WITH e AS (SELECT 'person' AS entity, uuid, createdDate FROM persons
           UNION ALL SELECT kind, uuid, createdDate FROM venues
           UNION ALL SELECT kind || '_organisation', uuid, createdDate FROM organisations)
SELECT DISTINCT entity, uuid FROM e WHERE createdDate > TIMESTAMPTZ '2026-07-01 00:00:00+00'
