-- All participants of changed grants that produced export rows.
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
g AS (SELECT coalesce(pairs.project_uuid, pairs.award_uuid) AS grant_uuid, pairs.award_uuid, pairs.changeType,
             CAST(coalesce(p.systemId, a.systemId) AS VARCHAR) AS record_id,
             CASE WHEN p.uuid IS NOT NULL AND p.participants IS NOT NULL THEN p.participants ELSE a.awardHolders END AS people
      FROM pairs LEFT JOIN projects p ON p.uuid = pairs.project_uuid LEFT JOIN awards a ON a.uuid = pairs.award_uuid),
ge AS (SELECT grant_uuid, award_uuid, changeType, record_id, generate_subscripts(people, 1) AS so, unnest(people) AS pp FROM g),
rows AS (SELECT ge.*, CASE WHEN ge.pp.person IS NOT NULL THEN 1 ELSE 0 END AS internal, rp.faculty_id
         FROM ge LEFT JOIN (SELECT pe.person_uuid, pe.email, d.faculty_id FROM (SELECT uuid AS person_uuid, staffOrganizationAssociations[1].emails[1].value AS email FROM persons) pe LEFT JOIN (SELECT lower(regexp_replace(email, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) AS email_key, arg_max(userid, seq) AS faculty_id FROM directory_users WHERE email IS NOT NULL AND userid IS NOT NULL AND regexp_replace(email, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '' AND regexp_replace(userid, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '' GROUP BY 1) d ON lower(regexp_replace(pe.email, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) = d.email_key) rp ON rp.person_uuid = ge.pp.person.uuid),
delivered AS (SELECT DISTINCT grant_uuid FROM rows
              WHERE internal = 1 AND faculty_id IS NOT NULL AND regexp_replace(faculty_id, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '')
SELECT DISTINCT record_id, faculty_id, pp.name.firstName AS first_name, CAST(NULL AS VARCHAR) AS middle_initial,
       pp.name.lastName AS last_name, pp.role.term['en_GB'] AS role, CAST(NULL AS VARCHAR) AS percent_effort,
       CAST(so AS INTEGER) AS sort_order, CAST(NULL AS VARCHAR) AS custom_coauthor_classifications,
       record_id AS system_id, grant_uuid AS uuid, changeType AS changetype
FROM rows WHERE grant_uuid IN (SELECT grant_uuid FROM delivered)
