-- Contributors of changed research outputs with resolved ids.
WITH c AS (SELECT * FROM (SELECT uuid, changeType, familySystemName, version, seq FROM change_log WHERE familySystemName IN ('ResearchOutput') QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY seq DESC) = 1) WHERE changeType IS DISTINCT FROM 'DELETE'),
a AS (SELECT r.uuid, r.systemId, CAST(r.so AS INTEGER) AS sort_order, CASE WHEN r.c.person IS NOT NULL THEN 1 ELSE 0 END AS internal, r.c.person.uuid AS person_uuid, r.c.externalPerson.uuid AS external_uuid, r.c.name.firstName AS first_name, r.c.name.lastName AS last_name, r.c.role.term['en_GB'] AS role, rp.email, rp.faculty_id FROM (SELECT uuid, systemId, generate_subscripts(contributors, 1) AS so, unnest(contributors) AS c FROM research_outputs) r LEFT JOIN (SELECT pe.person_uuid, pe.email, d.faculty_id FROM (SELECT uuid AS person_uuid, staffOrganizationAssociations[1].emails[1].value AS email FROM persons) pe LEFT JOIN (SELECT lower(regexp_replace(email, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) AS email_key, arg_max(userid, seq) AS faculty_id FROM directory_users WHERE email IS NOT NULL AND userid IS NOT NULL AND regexp_replace(email, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '' AND regexp_replace(userid, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '' GROUP BY 1) d ON lower(regexp_replace(pe.email, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) = d.email_key) rp ON rp.person_uuid = r.c.person.uuid)
SELECT a.uuid, c.changeType, a.sort_order, a.internal, a.person_uuid, a.first_name, a.last_name, a.role,
       a.email, a.faculty_id
FROM a JOIN c USING (uuid) WHERE a.uuid IN (SELECT uuid FROM research_outputs)
