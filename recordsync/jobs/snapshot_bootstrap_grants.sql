-- First-load grants: delta grants plus snapshot grants they do not replace.
WITH c AS (SELECT * FROM (SELECT uuid, changeType, familySystemName, version, seq FROM change_log WHERE familySystemName IN ('Project', 'Award') QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY seq DESC) = 1) WHERE changeType IS DISTINCT FROM 'DELETE'),
pc AS (SELECT uuid AS project_uuid, unnest(awardClusters) AS cl FROM projects),
pca AS (SELECT project_uuid, unnest(cl.containedAwards) AS ca FROM pc),
links AS (SELECT DISTINCT project_uuid, ca.uuid AS award_uuid FROM pca WHERE ca.uuid IN (SELECT uuid FROM awards)),
prow AS (SELECT c.uuid AS project_uuid, links.award_uuid, c.changeType, 'Project' AS trigger_family, 0 AS rnk
         FROM c LEFT JOIN links ON links.project_uuid = c.uuid
         WHERE c.familySystemName = 'Project' AND c.uuid IN (SELECT uuid FROM projects)),
arow AS (SELECT o.project_uuid, c.uuid AS award_uuid, c.changeType, 'Award' AS trigger_family, 1 AS rnk
         FROM c JOIN awards a ON a.uuid = c.uuid LEFT JOIN (SELECT cl.uuid AS cluster_uuid, arg_min(uuid, systemId) AS project_uuid FROM (SELECT uuid, systemId, unnest(awardClusters) AS cl FROM projects) WHERE cl.uuid IS NOT NULL GROUP BY 1) o ON o.cluster_uuid = a.cluster.uuid
         WHERE c.familySystemName = 'Award'),
pairs AS (SELECT project_uuid, award_uuid, changeType, trigger_family FROM (SELECT * FROM prow UNION ALL SELECT * FROM arow)
          QUALIFY row_number() OVER (PARTITION BY project_uuid, award_uuid ORDER BY rnk) = 1),
g AS (SELECT coalesce(pairs.project_uuid, pairs.award_uuid) AS uuid,
             CASE WHEN p.title IS NOT NULL AND a.title IS NOT NULL
                       AND coalesce(p.title['en_GB'], a.title['en_GB'], '') <> ''
                  THEN coalesce(p.title['en_GB'], a.title['en_GB']) ELSE 'None' END AS title,
             CASE WHEN p.shortTitle IS NOT NULL AND a.shortTitle IS NOT NULL
                  THEN coalesce(p.shortTitle['en_GB'], a.shortTitle['en_GB']) END AS contractid,
             coalesce(p.period.startDate, a.actualPeriod.startDate) AS startDate,
             a.fundings[1].funder.uuid AS funder
      FROM pairs LEFT JOIN projects p ON p.uuid = pairs.project_uuid LEFT JOIN awards a ON a.uuid = pairs.award_uuid),
ext AS (SELECT uuid, max(name['en_GB']) AS name FROM organisations WHERE kind = 'external' GROUP BY uuid),
d AS (SELECT g.uuid, g.title, ext.name AS sponsor, g.contractid, g.startDate FROM g LEFT JOIN ext ON ext.uuid = g.funder),
dl AS (SELECT uuid FROM (SELECT * FROM (SELECT uuid, changeType, familySystemName, version, seq FROM change_log WHERE familySystemName IN ('Project', 'Award') QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY seq DESC) = 1) ) WHERE changeType = 'DELETE')
SELECT uuid, 'delta' AS source, 'CREATE' AS changeType, title, sponsor, contractid, startDate FROM d
UNION ALL
SELECT uuid, 'snapshot', 'CREATE', title, sponser, shortTitle, startDate FROM base_snapshot
WHERE scope = 'Grants' AND uuid NOT IN (SELECT uuid FROM d) AND uuid NOT IN (SELECT uuid FROM dl)
