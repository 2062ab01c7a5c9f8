-- Changed grants: paired, merged per field and normalised.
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
ext AS (SELECT uuid, max(name['en_GB']) AS name FROM organisations WHERE kind = 'external' GROUP BY uuid)

SELECT coalesce(p.uuid, a.uuid) AS uuid, pairs.project_uuid, pairs.award_uuid, pairs.changeType, pairs.trigger_family,
       CAST(coalesce(p.systemId, a.systemId) AS VARCHAR) AS systemId,
       CASE WHEN (p.title IS NOT NULL AND a.title IS NOT NULL) AND coalesce(p.title['en_GB'], a.title['en_GB'], '') <> ''
            THEN coalesce(p.title['en_GB'], a.title['en_GB']) ELSE 'None' END AS title,
       CASE WHEN (p.shortTitle IS NOT NULL AND a.shortTitle IS NOT NULL) THEN coalesce(p.shortTitle['en_GB'], a.shortTitle['en_GB']) END AS contractid,
       CASE WHEN (p.keywordGroups IS NOT NULL AND a.keywordGroups IS NOT NULL) THEN
            (SELECT CASE x WHEN 'Award Active' THEN 'Funded - In Progress' WHEN 'Award Pending' THEN 'Funded - In Progress' WHEN 'Funded - In Progress' THEN 'Funded - In Progress' WHEN 'Withdrawn' THEN 'Withdrawn' WHEN 'Award Suspended' THEN 'Withdrawn' WHEN 'Terminated' THEN 'Terminated' ELSE 'Completed' END FROM (SELECT list_filter(p.keywordGroups, lambda k: k.name['en_GB'] = 'Project Status')[1].classifications[1].term['en_GB'] AS x))
            ELSE 'Completed' END AS awardStatus,
       coalesce(a.awardDate, p.period.startDate, a.actualPeriod.startDate) AS awardStatusDate,
       a.awardDate AS awardDate,
       coalesce(p.period.startDate, a.actualPeriod.startDate) AS startDate,
       coalesce(p.period.endDate, a.actualPeriod.endDate) AS endDate,
       a.fundings[1].awardedAmount.value AS totalAwardAmount,
       coalesce(a.fundings[1].awardedAmount.currency, 'QAR') AS currency,
       a.fundings[1].funder.uuid AS funder_uuid,
       ext.name AS sponsor, ext.name AS fundingType,
       CASE WHEN (p.type IS NOT NULL AND a.type IS NOT NULL) THEN
            (SELECT CASE WHEN x IN ('Experimental Development/Translation Research', 'Applied Research', 'Basic Research', 'Others') THEN 'Research' ELSE x END FROM (SELECT coalesce(a.type.term['en_GB'], p.type.term['en_GB']) AS x)) END AS grantType,
       CASE WHEN (p.keywordGroups IS NOT NULL AND a.keywordGroups IS NOT NULL) THEN
            list_filter(a.keywordGroups, lambda k: k.name['en_GB'] = 'Funding Type')[1].classifications[1].term['en_GB']
            END AS internal_external,
       CASE WHEN (p.descriptions IS NOT NULL AND a.descriptions IS NOT NULL) THEN
            list_filter(p.descriptions, lambda d: d.type.uri = '/vocab/project/descriptions/layabstract')[1].value['en_GB']
            END AS abstract,
       CASE WHEN (p.visibility IS NOT NULL AND a.visibility IS NOT NULL) THEN lower(regexp_replace(a.visibility.description['en_GB'], '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) END AS visible,
       CASE WHEN (p.typeDiscriminator IS NOT NULL AND a.typeDiscriminator IS NOT NULL) AND coalesce(p.typeDiscriminator, '') <> '' THEN 'Project' ELSE 'Award' END AS typeDisc,
       CAST(NULL AS VARCHAR) AS url, CAST(NULL AS VARCHAR) AS description
FROM pairs pairs LEFT JOIN projects p ON p.uuid = pairs.project_uuid LEFT JOIN awards a ON a.uuid = pairs.award_uuid
LEFT JOIN ext ON ext.uuid = a.fundings[1].funder.uuid
