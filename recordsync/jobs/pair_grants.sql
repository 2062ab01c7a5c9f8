-- Changed projects and awards paired with their counterparts.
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
          QUALIFY row_number() OVER (PARTITION BY project_uuid, award_uuid ORDER BY rnk) = 1)
SELECT project_uuid, award_uuid, changeType, trigger_family FROM pairs
