-- Every person with email and resolved id.
SELECT person_uuid, email, faculty_id FROM (SELECT pe.person_uuid, pe.email, d.faculty_id FROM (SELECT uuid AS person_uuid, staffOrganizationAssociations[1].emails[1].value AS email FROM persons) pe LEFT JOIN (SELECT lower(regexp_replace(email, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) AS email_key, arg_max(userid, seq) AS faculty_id FROM directory_users WHERE email IS NOT NULL AND userid IS NOT NULL AND regexp_replace(email, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '' AND regexp_replace(userid, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '' GROUP BY 1) d ON lower(regexp_replace(pe.email, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) = d.email_key)
