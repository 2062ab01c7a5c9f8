-- Snapshot authors resolved through staff numbers to emails and ids.
WITH sa AS (SELECT uuid, scope, unnest(authors) AS x FROM base_snapshot),
sa2 AS (SELECT uuid, scope, x.seq AS seq, CASE WHEN isnan(x.primary_id) THEN NULL WHEN x.primary_id = floor(x.primary_id) THEN CAST(CAST(x.primary_id AS BIGINT) AS VARCHAR) ELSE CAST(x.primary_id AS VARCHAR) END AS primary_id, x.first_name AS first_name,
               x.last_name AS last_name, x.role AS role FROM sa),
pid AS (SELECT i.value AS primary_key, arg_min(email, systemId) AS email
        FROM (SELECT systemId, unnest(identifiers) AS i, staffOrganizationAssociations[1].emails[1].value AS email FROM persons)
        WHERE i.typeDiscriminator = 'PrimaryId' AND i.value IS NOT NULL GROUP BY 1),
di AS (SELECT lower(regexp_replace(email, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) AS email_key, arg_max(userid, seq) AS faculty_id FROM directory_users WHERE email IS NOT NULL AND userid IS NOT NULL AND regexp_replace(email, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '' AND regexp_replace(userid, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '' GROUP BY 1)
SELECT sa2.uuid, sa2.seq, CAST(row_number() OVER (PARTITION BY sa2.uuid ORDER BY sa2.seq) AS INTEGER) AS sort_order,
       sa2.primary_id, pid.email, di.faculty_id
FROM sa2 LEFT JOIN pid ON pid.primary_key = sa2.primary_id
LEFT JOIN di ON di.email_key = lower(regexp_replace(pid.email, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'))
