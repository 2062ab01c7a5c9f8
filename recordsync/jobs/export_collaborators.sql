-- All authors of research outputs that produced export rows.
WITH c AS (SELECT * FROM (SELECT uuid, changeType, familySystemName, version, seq FROM change_log WHERE familySystemName IN ('ResearchOutput') QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY seq DESC) = 1) WHERE changeType IS DISTINCT FROM 'DELETE'),
r AS (SELECT r.*, c.changeType, coalesce(list_filter(publicationStatuses, lambda x: x.current)[1], publicationStatuses[1]) AS st,
             list_filter(list_transform(electronicVersions, lambda e: e.doi), lambda d: d IS NOT NULL AND regexp_replace(d, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '') AS dl
      FROM research_outputs r JOIN c USING (uuid)),
pub AS (SELECT uuid, name,
               nullif(array_to_string(list_filter(list_transform(countries, lambda t: t.term['en_GB']), lambda v: v IS NOT NULL), '; '), '') AS country
        FROM venues WHERE kind = 'publisher'),
ev AS (SELECT * FROM venues WHERE kind = 'event'),
imp AS (SELECT journal_id, year, decimalValue AS impact FROM (SELECT journal_id, year, item_pos, generate_subscripts(metricValues, 1) AS ep, unnest(metricValues) AS mv FROM journal_metrics WHERE year IS NOT NULL) x, LATERAL (SELECT x.mv.decimalValue AS decimalValue) WHERE x.mv.metricId = 'impactFactor' QUALIFY row_number() OVER (PARTITION BY journal_id, year ORDER BY item_pos, ep) = 1),
m AS (SELECT r.uuid, r.systemId, r.changeType, r.type.term['en_GB'] AS subtype, r.title.value AS title,
             r.st.publicationStatus.term['en_GB'] AS status, r.st.publicationDate.year AS y,
             r.st.publicationDate.month AS mo, r.st.publicationDate.day AS d,
             nullif(array_to_string(list_filter(r.dl, lambda x, i: list_position(r.dl, x) = i), '; '), '') AS doi,
             nullif(array_to_string(list_filter(list_transform(r.publicationSeries, lambda x: CASE WHEN x.name.value IS NOT NULL AND regexp_replace(x.name.value, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '' THEN x.name.value END), lambda v: v IS NOT NULL), '; '), '') AS series,
             nullif(array_to_string(list_filter(list_transform(r.links, lambda x: CASE WHEN x.url IS NOT NULL AND regexp_replace(x.url, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '' THEN x.url END), lambda v: v IS NOT NULL), '; '), '') AS url,
             nullif(array_to_string(list_filter(list_transform(r.electronicISBNs, lambda x: CASE WHEN x IS NOT NULL AND regexp_replace(x, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '' THEN x END), lambda v: v IS NOT NULL), '; '), '') AS isbn_e,
             nullif(array_to_string(list_filter(list_transform(r.printISBNs, lambda x: CASE WHEN x IS NOT NULL AND regexp_replace(x, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '' THEN x END), lambda v: v IS NOT NULL), '; '), '') AS isbn_p,
             nullif(array_to_string(list_filter(list_transform(r.hostPublicationEditors, lambda x: nullif(concat_ws(' ', CASE WHEN x.firstName IS NOT NULL AND regexp_replace(x.firstName, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '' THEN x.firstName END, CASE WHEN x.lastName IS NOT NULL AND regexp_replace(x.lastName, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '' THEN x.lastName END), '')), lambda v: v IS NOT NULL), '; '), '') AS editors,
             r.journalAssociation.title.title AS journal_title, r.journalAssociation.issn.issn AS issn,
             r.abstract['en_GB'] AS abstract, r.volume, r.edition, r.numberOfPages, r.pages, r.journalNumber,
             r.hostPublicationTitle.value AS host_title, r.patentNumber AS patent_number,
             r.country.term['en_GB'] AS country, pub.name AS publisher_name, pub.country AS publisher_country,
             ev.title['en_GB'] AS event_title, ev.city AS event_city, ev.country.term['en_GB'] AS event_country,
             imp.impact AS impact
      FROM r LEFT JOIN pub ON pub.uuid = r.publisher.uuid LEFT JOIN ev ON ev.uuid = r.event.uuid
      LEFT JOIN imp ON imp.journal_id = r.journalAssociation.journal.uuid AND imp.year = r.st.publicationDate.year),
k AS (SELECT a.* FROM (SELECT r.uuid, r.systemId, CAST(r.so AS INTEGER) AS sort_order, CASE WHEN r.c.person IS NOT NULL THEN 1 ELSE 0 END AS internal, r.c.person.uuid AS person_uuid, r.c.externalPerson.uuid AS external_uuid, r.c.name.firstName AS first_name, r.c.name.lastName AS last_name, r.c.role.term['en_GB'] AS role, rp.email, rp.faculty_id FROM (SELECT uuid, systemId, generate_subscripts(contributors, 1) AS so, unnest(contributors) AS c FROM research_outputs) r LEFT JOIN (SELECT pe.person_uuid, pe.email, d.faculty_id FROM (SELECT uuid AS person_uuid, staffOrganizationAssociations[1].emails[1].value AS email FROM persons) pe LEFT JOIN (SELECT lower(regexp_replace(email, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) AS email_key, arg_max(userid, seq) AS faculty_id FROM directory_users WHERE email IS NOT NULL AND userid IS NOT NULL AND regexp_replace(email, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '' AND regexp_replace(userid, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '' GROUP BY 1) d ON lower(regexp_replace(pe.email, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) = d.email_key) rp ON rp.person_uuid = r.c.person.uuid) a WHERE a.uuid IN (SELECT uuid FROM m)
      AND a.internal = 1 AND a.faculty_id IS NOT NULL AND regexp_replace(a.faculty_id, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> ''),

i AS (SELECT uuid, sort_order, last_name, first_name,
             nullif(concat_ws(', ', nullif(regexp_replace(last_name, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), ''), nullif(regexp_replace(first_name, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '')), '')
             || ' |' || CASE WHEN upper(role) IN ('EDITOR', 'GUEST_EDITOR') THEN 'Editor' ELSE 'Author' END || '|' AS item
      FROM k),
d AS (SELECT * FROM i WHERE item IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY uuid, item ORDER BY sort_order NULLS LAST, last_name NULLS LAST, first_name NULLS LAST) = 1),
s AS (SELECT uuid, string_agg(item, '; ' ORDER BY sort_order NULLS LAST, last_name NULLS LAST, first_name NULLS LAST) AS coauthor
      FROM d GROUP BY uuid),
j AS (SELECT m.*, k.faculty_id, k.role, s.coauthor FROM m JOIN k USING (uuid) LEFT JOIN s USING (uuid)),
ex AS (SELECT DISTINCT uuid FROM j WHERE subtype IN ('Article', 'Conference article', 'Review article', 'Conference contribution', 'Book', 'Chapter', 'Editorial', 'Patent', 'Comment/debate', 'Commissioned report', 'Foreword/postscript', 'Letter', 'Meeting Abstract', 'Other contribution', 'Paper', 'Short survey'))
SELECT DISTINCT CAST(a.systemId AS VARCHAR) AS record_id, a.faculty_id, a.first_name, CAST(NULL AS VARCHAR) AS middle_initial,
       a.last_name, a.role, CAST(NULL AS VARCHAR) AS percent_effort, a.sort_order,
       CAST(NULL AS VARCHAR) AS custom_coauthor_classifications, CAST(a.systemId AS VARCHAR) AS system_id, a.uuid,
       c.changeType AS changetype
FROM (SELECT r.uuid, r.systemId, CAST(r.so AS INTEGER) AS sort_order, CASE WHEN r.c.person IS NOT NULL THEN 1 ELSE 0 END AS internal, r.c.person.uuid AS person_uuid, r.c.externalPerson.uuid AS external_uuid, r.c.name.firstName AS first_name, r.c.name.lastName AS last_name, r.c.role.term['en_GB'] AS role, rp.email, rp.faculty_id FROM (SELECT uuid, systemId, generate_subscripts(contributors, 1) AS so, unnest(contributors) AS c FROM research_outputs) r LEFT JOIN (SELECT pe.person_uuid, pe.email, d.faculty_id FROM (SELECT uuid AS person_uuid, staffOrganizationAssociations[1].emails[1].value AS email FROM persons) pe LEFT JOIN (SELECT lower(regexp_replace(email, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) AS email_key, arg_max(userid, seq) AS faculty_id FROM directory_users WHERE email IS NOT NULL AND userid IS NOT NULL AND regexp_replace(email, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '' AND regexp_replace(userid, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '' GROUP BY 1) d ON lower(regexp_replace(pe.email, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) = d.email_key) rp ON rp.person_uuid = r.c.person.uuid) a JOIN ex USING (uuid) JOIN c USING (uuid)
