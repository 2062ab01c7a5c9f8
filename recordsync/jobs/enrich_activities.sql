-- Changed activities as custom-section rows with inline participants.
WITH c AS (SELECT * FROM (SELECT uuid, changeType, familySystemName, version, seq FROM change_log WHERE familySystemName IN ('Activity') QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY seq DESC) = 1) WHERE changeType IS DISTINCT FROM 'DELETE'),
a AS (SELECT a.*, c.changeType FROM activities a JOIN c USING (uuid)),
o AS (SELECT uuid AS org_uuid, arg_max(name['en_GB'], CASE WHEN kind = 'external' THEN 1 ELSE 0 END) AS org_name FROM organisations GROUP BY uuid),
p AS (SELECT uuid, generate_subscripts(persons, 1) AS so, unnest(persons) AS pp FROM a),
rp AS (SELECT pe.person_uuid, pe.email, d.faculty_id FROM (SELECT uuid AS person_uuid, staffOrganizationAssociations[1].emails[1].value AS email FROM persons) pe LEFT JOIN (SELECT lower(regexp_replace(email, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) AS email_key, arg_max(userid, seq) AS faculty_id FROM directory_users WHERE email IS NOT NULL AND userid IS NOT NULL AND regexp_replace(email, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '' AND regexp_replace(userid, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '' GROUP BY 1) d ON lower(regexp_replace(pe.email, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) = d.email_key)
SELECT a.uuid, a.changeType, 'Custom Sections' AS type, nullif(concat_ws(': ', CASE WHEN a.typeDiscriminator IS NOT NULL AND regexp_replace(a.typeDiscriminator, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '' THEN a.typeDiscriminator END, CASE WHEN a.type.term['en_GB'] IS NOT NULL AND regexp_replace(a.type.term['en_GB'], '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '' THEN a.type.term['en_GB'] END), '') AS subtype,
       a.title['en_GB'] AS title, a.prettyUrlIdentifiers[1] AS url, o.org_name AS managing_organization,
       coalesce(a.memberOf.externalOrganization.uuid, a.memberOf.organization.uuid) AS member_of_uuid,
       a.period.startDate.year AS start_year, CAST(p.so AS INTEGER) AS sort_order,
       p.pp.person.uuid AS person_uuid, p.pp.role.term['en_GB'] AS role, rp.faculty_id
FROM a LEFT JOIN o ON o.org_uuid = a.managingOrganization.uuid
LEFT JOIN p ON p.uuid = a.uuid LEFT JOIN rp ON rp.person_uuid = p.pp.person.uuid
