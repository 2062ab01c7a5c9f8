-- Consulting activity rows per resolved faculty.
WITH ca AS (SELECT * FROM (SELECT uuid, changeType, familySystemName, version, seq FROM change_log WHERE familySystemName IN ('Activity') QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY seq DESC) = 1) WHERE changeType IS DISTINCT FROM 'DELETE'),
o AS (SELECT uuid AS org_uuid, arg_max(name['en_GB'], CASE WHEN kind = 'external' THEN 1 ELSE 0 END) AS org_name FROM organisations GROUP BY uuid),
a AS (SELECT a.*, ca.changeType, nullif(concat_ws(': ', CASE WHEN a.typeDiscriminator IS NOT NULL AND regexp_replace(a.typeDiscriminator, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '' THEN a.typeDiscriminator END, CASE WHEN a.type.term['en_GB'] IS NOT NULL AND regexp_replace(a.type.term['en_GB'], '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '' THEN a.type.term['en_GB'] END), '') AS subtype FROM activities a JOIN ca USING (uuid)),
p AS (SELECT uuid, unnest(persons) AS pp FROM a),
rp AS (SELECT pe.person_uuid, pe.email, d.faculty_id FROM (SELECT uuid AS person_uuid, staffOrganizationAssociations[1].emails[1].value AS email FROM persons) pe LEFT JOIN (SELECT lower(regexp_replace(email, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) AS email_key, arg_max(userid, seq) AS faculty_id FROM directory_users WHERE email IS NOT NULL AND userid IS NOT NULL AND regexp_replace(email, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '' AND regexp_replace(userid, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '' GROUP BY 1) d ON lower(regexp_replace(pe.email, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) = d.email_key),
j AS (SELECT a.*, o1.org_name AS managing_organization, o2.org_name AS member_of_name, rp.faculty_id
      FROM a JOIN p USING (uuid) LEFT JOIN rp ON rp.person_uuid = p.pp.person.uuid
      LEFT JOIN o o1 ON o1.org_uuid = a.managingOrganization.uuid
      LEFT JOIN o o2 ON o2.org_uuid = coalesce(a.memberOf.externalOrganization.uuid, a.memberOf.organization.uuid)
      WHERE p.pp.person IS NOT NULL AND rp.faculty_id IS NOT NULL AND regexp_replace(rp.faculty_id, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '')
SELECT DISTINCT uuid AS record_id, coalesce(CAST(faculty_id AS VARCHAR), '') AS faculty_id, coalesce(CAST(subtype AS VARCHAR), '') AS subtype, coalesce(CAST(title['en_GB'] AS VARCHAR), '') AS work_title, coalesce(CAST(nullif(array_to_string(list_filter(list_transform(descriptions, lambda x: CASE WHEN x.value['en_GB'] IS NOT NULL AND regexp_replace(x.value['en_GB'], '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '' THEN x.value['en_GB'] END), lambda v: v IS NOT NULL), '; '), '') AS VARCHAR), '') AS description_of_engagement, CASE WHEN period.startDate.year IS NOT NULL AND coalesce(period.startDate.month, 1) BETWEEN 1 AND 12 AND coalesce(period.startDate.day, 1) BETWEEN 1 AND 31 THEN format('{:04d}-{:02d}-{:02d}', period.startDate.year, coalesce(period.startDate.month, 1), coalesce(period.startDate.day, 1)) ELSE '' END AS start_date, CASE WHEN period.endDate.year IS NOT NULL AND coalesce(period.endDate.month, 1) BETWEEN 1 AND 12 AND coalesce(period.endDate.day, 1) BETWEEN 1 AND 31 THEN format('{:04d}-{:02d}-{:02d}', period.endDate.year, coalesce(period.endDate.month, 1), coalesce(period.endDate.day, 1)) ELSE '' END AS end_date, coalesce(CASE WHEN member_of_name IS NULL OR lower(regexp_replace(member_of_name, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) IN ('', 'nan', 'null', 'none', '<na>') THEN NULL ELSE regexp_replace(member_of_name, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') END, CASE WHEN managing_organization IS NULL OR lower(regexp_replace(managing_organization, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) IN ('', 'nan', 'null', 'none', '<na>') THEN NULL ELSE regexp_replace(managing_organization, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') END, '') AS client_name, '' AS estimated_hours, '' AS status, uuid AS uuid_output, changeType AS changetype, 'To be Reviewed - Ch' AS review
FROM j WHERE subtype = 'Other: Consulting'
