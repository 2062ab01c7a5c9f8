-- The person dimension after upserting the persons created since a day before its newest refresh.
WITH w AS (SELECT coalesce(max(ingest_ts) - INTERVAL 24 HOUR, TIMESTAMPTZ '2026-01-01 00:00:00+00') AS since FROM person_dimension),
n AS (SELECT uuid, systemId AS system_id, name.firstName AS first_name, name.lastName AS last_name,
             staffOrganizationAssociations[1].emails[1].value AS email,
             list_filter(identifiers, lambda i: i.typeDiscriminator = 'PrimaryId')[-1].value AS primary_id,
             list_filter(identifiers, lambda i: i.typeDiscriminator = 'ClassifiedId'
                         AND i.type.term['en_GB'] = 'Scopus Author ID')[-1].id AS scopus_author_id,
             list_filter(identifiers, lambda i: i.typeDiscriminator = 'ClassifiedId'
                         AND i.type.term['en_GB'] = 'Employee ID')[-1].id AS employee_id
      FROM persons, w WHERE createdDate > since)
SELECT *, true AS upserted, TIMESTAMPTZ '2026-08-01 00:00:00+00' AS ingest_ts FROM n
UNION ALL
SELECT uuid, system_id, first_name, last_name, email, primary_id, scopus_author_id, employee_id, false, ingest_ts
FROM person_dimension d WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.uuid = d.uuid)
