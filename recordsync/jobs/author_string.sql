-- Co-author cell of resolved internal authors per research output.
WITH k AS (SELECT * FROM (SELECT r.uuid, r.systemId, CAST(r.so AS INTEGER) AS sort_order, CASE WHEN r.c.person IS NOT NULL THEN 1 ELSE 0 END AS internal, r.c.person.uuid AS person_uuid, r.c.externalPerson.uuid AS external_uuid, r.c.name.firstName AS first_name, r.c.name.lastName AS last_name, r.c.role.term['en_GB'] AS role, rp.email, rp.faculty_id FROM (SELECT uuid, systemId, generate_subscripts(contributors, 1) AS so, unnest(contributors) AS c FROM research_outputs) r LEFT JOIN (SELECT pe.person_uuid, pe.email, d.faculty_id FROM (SELECT uuid AS person_uuid, staffOrganizationAssociations[1].emails[1].value AS email FROM persons) pe LEFT JOIN (SELECT lower(regexp_replace(email, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) AS email_key, arg_max(userid, seq) AS faculty_id FROM directory_users WHERE email IS NOT NULL AND userid IS NOT NULL AND regexp_replace(email, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '' AND regexp_replace(userid, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '' GROUP BY 1) d ON lower(regexp_replace(pe.email, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) = d.email_key) rp ON rp.person_uuid = r.c.person.uuid) WHERE internal = 1 AND faculty_id IS NOT NULL AND regexp_replace(faculty_id, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> ''),

i AS (SELECT uuid, sort_order, last_name, first_name,
             nullif(concat_ws(', ', nullif(regexp_replace(last_name, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), ''), nullif(regexp_replace(first_name, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '')), '')
             || ' |' || CASE WHEN upper(role) IN ('EDITOR', 'GUEST_EDITOR') THEN 'Editor' ELSE 'Author' END || '|' AS item
      FROM k),
d AS (SELECT * FROM i WHERE item IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY uuid, item ORDER BY sort_order NULLS LAST, last_name NULLS LAST, first_name NULLS LAST) = 1),
s AS (SELECT uuid, string_agg(item, '; ' ORDER BY sort_order NULLS LAST, last_name NULLS LAST, first_name NULLS LAST) AS coauthor
      FROM d GROUP BY uuid)
SELECT u.uuid, s.coauthor FROM (SELECT DISTINCT uuid FROM k) u LEFT JOIN s USING (uuid)
