-- Export type of every research output and activity.
WITH r AS (SELECT 'research_output' AS source, uuid, type.term['en_GB'] AS subtype FROM research_outputs),
a AS (SELECT 'activity' AS source, a.uuid, nullif(concat_ws(': ', CASE WHEN a.typeDiscriminator IS NOT NULL AND regexp_replace(a.typeDiscriminator, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '' THEN a.typeDiscriminator END, CASE WHEN a.type.term['en_GB'] IS NOT NULL AND regexp_replace(a.type.term['en_GB'], '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '' THEN a.type.term['en_GB'] END), '') AS subtype FROM activities a)
SELECT source, uuid, subtype, CASE subtype WHEN 'Article' THEN 'Journal' WHEN 'Conference article' THEN 'Journal' WHEN 'Review article' THEN 'Journal' WHEN 'Conference contribution' THEN 'Proceeding' WHEN 'Book' THEN 'Book' WHEN 'Chapter' THEN 'Chapter' WHEN 'Editorial' THEN 'Editorial' WHEN 'Patent' THEN 'Patent' WHEN 'Comment/debate' THEN 'Other' WHEN 'Commissioned report' THEN 'Other' WHEN 'Foreword/postscript' THEN 'Other' WHEN 'Letter' THEN 'Other' WHEN 'Meeting Abstract' THEN 'Other' WHEN 'Other contribution' THEN 'Other' WHEN 'Paper' THEN 'Other' WHEN 'Short survey' THEN 'Other' END AS export_type FROM r
UNION ALL
SELECT source, uuid, subtype, CASE WHEN subtype IN ('Service: Professional', 'Service: University - other than Committees', 'Other: Professional Membership', 'Other: Consulting') THEN subtype END AS export_type FROM a
