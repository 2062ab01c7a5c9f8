-- Per-scope run metrics of a delivery, long form.
WITH ex AS (WITH c AS (SELECT * FROM (SELECT uuid, changeType, familySystemName, version, seq FROM change_log WHERE familySystemName IN ('Project', 'Award') QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY seq DESC) = 1) WHERE changeType IS DISTINCT FROM 'DELETE'),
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
             CASE WHEN p.uuid IS NOT NULL AND p.participants IS NOT NULL THEN p.participants ELSE a.awardHolders END AS people
      FROM pairs LEFT JOIN projects p ON p.uuid = pairs.project_uuid LEFT JOIN awards a ON a.uuid = pairs.award_uuid),
ge AS (SELECT grant_uuid, award_uuid, changeType, generate_subscripts(people, 1) AS so, unnest(people) AS pp FROM g),
gr AS (SELECT ge.grant_uuid, ge.award_uuid, ge.changeType, CAST(ge.so AS INTEGER) AS sort_order,
              CASE WHEN ge.pp.person IS NOT NULL THEN 1 ELSE 0 END AS internal, ge.pp.person.uuid AS person_uuid,
              ge.pp.role.term['en_GB'] AS role, rp.faculty_id
       FROM ge LEFT JOIN (SELECT pe.person_uuid, pe.email, d.faculty_id FROM (SELECT uuid AS person_uuid, staffOrganizationAssociations[1].emails[1].value AS email FROM persons) pe LEFT JOIN (SELECT lower(regexp_replace(email, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) AS email_key, arg_max(userid, seq) AS faculty_id FROM directory_users WHERE email IS NOT NULL AND userid IS NOT NULL AND regexp_replace(email, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '' AND regexp_replace(userid, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '' GROUP BY 1) d ON lower(regexp_replace(pe.email, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) = d.email_key) rp ON rp.person_uuid = ge.pp.person.uuid),
ext AS (SELECT uuid, max(name['en_GB']) AS name FROM organisations WHERE kind = 'external' GROUP BY uuid),
gv AS (
  SELECT pairs.project_uuid, pairs.award_uuid, pairs.changeType,
         coalesce(p.uuid, a.uuid) AS uuid,
         CASE WHEN (p.keywordGroups IS NOT NULL AND a.keywordGroups IS NOT NULL) THEN
              (SELECT CASE x WHEN 'Award Active' THEN 'Funded - In Progress' WHEN 'Award Pending' THEN 'Funded - In Progress' WHEN 'Funded - In Progress' THEN 'Funded - In Progress' WHEN 'Withdrawn' THEN 'Withdrawn' WHEN 'Award Suspended' THEN 'Withdrawn' WHEN 'Terminated' THEN 'Terminated' ELSE 'Completed' END FROM (SELECT list_filter(p.keywordGroups, lambda k: k.name['en_GB'] = 'Project Status')[1].classifications[1].term['en_GB'] AS x))
              ELSE 'Completed' END AS awardStatus,
         coalesce(a.awardDate, p.period.startDate, a.actualPeriod.startDate) AS awardStatusDate,
         CASE WHEN (p.title IS NOT NULL AND a.title IS NOT NULL) AND coalesce(p.title['en_GB'], a.title['en_GB'], '') <> ''
              THEN coalesce(p.title['en_GB'], a.title['en_GB']) ELSE 'None' END AS title,
         ext.name AS sponsor,
         CASE WHEN (p.shortTitle IS NOT NULL AND a.shortTitle IS NOT NULL) THEN coalesce(p.shortTitle['en_GB'], a.shortTitle['en_GB']) END AS contractid,
         a.awardDate AS awardDate,
         coalesce(p.period.startDate, a.actualPeriod.startDate) AS startDate,
         coalesce(p.period.endDate, a.actualPeriod.endDate) AS endDate,
         a.fundings[1].awardedAmount.value AS totalAwardAmount,
         coalesce(a.fundings[1].awardedAmount.currency, 'QAR') AS currency,
         CASE WHEN (p.descriptions IS NOT NULL AND a.descriptions IS NOT NULL) THEN
              list_filter(p.descriptions, lambda d: d.type.uri = '/vocab/project/descriptions/layabstract')[1].value['en_GB']
              END AS abstract,
         CASE WHEN (p.type IS NOT NULL AND a.type IS NOT NULL) THEN
              (SELECT CASE WHEN x IN ('Experimental Development/Translation Research', 'Applied Research', 'Basic Research', 'Others') THEN 'Research' ELSE x END FROM (SELECT coalesce(a.type.term['en_GB'], p.type.term['en_GB']) AS x)) END AS grantType
  FROM pairs LEFT JOIN projects p ON p.uuid = pairs.project_uuid LEFT JOIN awards a ON a.uuid = pairs.award_uuid
  LEFT JOIN ext ON ext.uuid = a.fundings[1].funder.uuid),
f AS (SELECT grant_uuid, award_uuid, faculty_id, role FROM gr
      WHERE internal = 1 AND faculty_id IS NOT NULL AND regexp_replace(faculty_id, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '')
SELECT DISTINCT coalesce(CAST(gv.uuid AS VARCHAR), '') AS record_id, coalesce(CAST(f.faculty_id AS VARCHAR), '') AS faculty_id, '' AS faculty_percent_contribution,
       CASE upper(f.role) WHEN 'PI' THEN 'PI' WHEN 'COPI' THEN 'CoPI' WHEN 'COINVESTIGATOR' THEN 'COINVESTIGATOR' WHEN 'OTHER' THEN 'OTHER' ELSE 'Author' END AS faculty_role, coalesce(CAST(awardStatus AS VARCHAR), '') AS status, coalesce(CAST(awardStatusDate AS VARCHAR), '') AS status_date,
       coalesce(CAST(title AS VARCHAR), '') AS title, coalesce(CAST(sponsor AS VARCHAR), '') AS sponsor, coalesce(CAST(contractid AS VARCHAR), '') AS grant_id_contract_id,
       coalesce(CAST(awardDate AS VARCHAR), '') AS award_date, coalesce(CAST(startDate AS VARCHAR), '') AS start_date, coalesce(CAST(endDate AS VARCHAR), '') AS end_date,
       coalesce(CAST(sponsor AS VARCHAR), '') AS type_of_funding, coalesce(CAST(totalAwardAmount AS VARCHAR), '') AS total_funding, coalesce(CAST(currency AS VARCHAR), '') AS currency,
       coalesce(CAST(abstract AS VARCHAR), '') AS abstract, '' AS description, '' AS url, coalesce(CAST(grantType AS VARCHAR), '') AS type_of_grant,
       coalesce(CAST(gv.uuid AS VARCHAR), '') AS uuid_output,
       CASE WHEN (CASE WHEN regexp_replace(f.faculty_id, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') IS NULL OR regexp_replace(f.faculty_id, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') = '' THEN NULL WHEN (CASE WHEN regexp_full_match(regexp_replace(f.faculty_id, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(regexp_replace(f.faculty_id, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) = floor((CASE WHEN regexp_full_match(regexp_replace(f.faculty_id, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(regexp_replace(f.faculty_id, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END)) AND try_cast((CASE WHEN regexp_full_match(regexp_replace(f.faculty_id, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(regexp_replace(f.faculty_id, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS BIGINT) IS NOT NULL THEN CAST(CAST((CASE WHEN regexp_full_match(regexp_replace(f.faculty_id, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(regexp_replace(f.faculty_id, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS BIGINT) AS VARCHAR) ELSE regexp_replace(f.faculty_id, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') END) IS NULL THEN gv.uuid ELSE gv.uuid || '_' || (CASE WHEN regexp_replace(f.faculty_id, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') IS NULL OR regexp_replace(f.faculty_id, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') = '' THEN NULL WHEN (CASE WHEN regexp_full_match(regexp_replace(f.faculty_id, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(regexp_replace(f.faculty_id, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) = floor((CASE WHEN regexp_full_match(regexp_replace(f.faculty_id, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(regexp_replace(f.faculty_id, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END)) AND try_cast((CASE WHEN regexp_full_match(regexp_replace(f.faculty_id, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(regexp_replace(f.faculty_id, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS BIGINT) IS NOT NULL THEN CAST(CAST((CASE WHEN regexp_full_match(regexp_replace(f.faculty_id, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(regexp_replace(f.faculty_id, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS BIGINT) AS VARCHAR) ELSE regexp_replace(f.faculty_id, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') END) END
         AS record_id_system_faculty,
       gv.changeType AS changetype, 'To be Reviewed - Ch' AS review
FROM gv JOIN f ON f.grant_uuid = gv.uuid AND f.award_uuid IS NOT DISTINCT FROM gv.award_uuid),
co AS (WITH c AS (SELECT * FROM (SELECT uuid, changeType, familySystemName, version, seq FROM change_log WHERE familySystemName IN ('Project', 'Award') QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY seq DESC) = 1) WHERE changeType IS DISTINCT FROM 'DELETE'),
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
FROM rows WHERE grant_uuid IN (SELECT grant_uuid FROM delivered)),
sl AS (SELECT * FROM (SELECT CASE familySystemName WHEN 'ResearchOutput' THEN 'Scholarly Activities' WHEN 'Project' THEN 'Grants' WHEN 'Award' THEN 'Grants' WHEN 'Activity' THEN 'Custom Sections' END AS scope, uuid, changeType, seq FROM change_log
                      WHERE familySystemName IN ('ResearchOutput', 'Project', 'Award', 'Activity'))
       QUALIFY row_number() OVER (PARTITION BY scope, uuid ORDER BY seq DESC) = 1),
c AS (SELECT * FROM (SELECT uuid, changeType, familySystemName, version, seq FROM change_log WHERE familySystemName IN ('Project', 'Award') QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY seq DESC) = 1) WHERE changeType IS DISTINCT FROM 'DELETE'),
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
             CASE WHEN p.uuid IS NOT NULL AND p.participants IS NOT NULL THEN p.participants ELSE a.awardHolders END AS people
      FROM pairs LEFT JOIN projects p ON p.uuid = pairs.project_uuid LEFT JOIN awards a ON a.uuid = pairs.award_uuid),
ge AS (SELECT grant_uuid, award_uuid, changeType, generate_subscripts(people, 1) AS so, unnest(people) AS pp FROM g),
gr AS (SELECT ge.grant_uuid, ge.award_uuid, ge.changeType, CAST(ge.so AS INTEGER) AS sort_order,
              CASE WHEN ge.pp.person IS NOT NULL THEN 1 ELSE 0 END AS internal, ge.pp.person.uuid AS person_uuid,
              ge.pp.role.term['en_GB'] AS role, rp.faculty_id
       FROM ge LEFT JOIN (SELECT pe.person_uuid, pe.email, d.faculty_id FROM (SELECT uuid AS person_uuid, staffOrganizationAssociations[1].emails[1].value AS email FROM persons) pe LEFT JOIN (SELECT lower(regexp_replace(email, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) AS email_key, arg_max(userid, seq) AS faculty_id FROM directory_users WHERE email IS NOT NULL AND userid IS NOT NULL AND regexp_replace(email, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '' AND regexp_replace(userid, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '' GROUP BY 1) d ON lower(regexp_replace(pe.email, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) = d.email_key) rp ON rp.person_uuid = ge.pp.person.uuid),
gv AS (SELECT coalesce(project_uuid, award_uuid) AS uuid FROM pairs),
m AS (
  SELECT 'Grants' AS scope, 'received' AS metric, changeType AS dimension, count(*) AS value FROM sl
   WHERE scope = 'Grants' AND changeType IN ('CREATE', 'UPDATE', 'DELETE') GROUP BY changeType
  UNION ALL SELECT 'Grants', 'enriched', '(n/a)', count(*) FROM pairs
  UNION ALL SELECT 'Grants', 'faculty_match_rate', '(n/a)',
         CASE WHEN count(*) FILTER (WHERE internal = 1) = 0 THEN NULL
              ELSE count(*) FILTER (WHERE internal = 1 AND faculty_id IS NOT NULL AND regexp_replace(faculty_id, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '')
                   / count(*) FILTER (WHERE internal = 1) END FROM gr
  UNION ALL SELECT 'Grants', 'delivered', CASE changetype WHEN 'CREATE' THEN 'new' ELSE 'updates' END, count(*)
   FROM ex WHERE changetype IN ('CREATE', 'UPDATE') GROUP BY 3
  UNION ALL SELECT 'Grants', 'distinct_delivered', '(n/a)', count(DISTINCT uuid_output) FROM ex
  UNION ALL SELECT 'Grants', 'silently_dropped', '(n/a)', count(DISTINCT uuid) FROM gv
   WHERE uuid NOT IN (SELECT uuid_output FROM ex)
  UNION ALL SELECT 'Grants', 'deletes_delivered', '(n/a)', count(*) FROM sl WHERE scope = 'Grants' AND changeType = 'DELETE'
  UNION ALL SELECT 'Grants', 'collaborators_exported', '(n/a)', count(*) FROM co
  UNION ALL SELECT k.scope, k.metric, '(n/a)', count(sl.uuid)
   FROM (VALUES ('Scholarly Activities', 'deletes_received'), ('Scholarly Activities', 'deletes_delivered'),
                ('Custom Sections', 'deletes_received'), ('Custom Sections', 'deletes_delivered')) k(scope, metric)
   LEFT JOIN sl ON sl.scope = k.scope AND sl.changeType = 'DELETE' GROUP BY k.scope, k.metric)
SELECT scope, metric, dimension, CAST(value AS DOUBLE) AS value FROM m ORDER BY scope, metric, dimension
