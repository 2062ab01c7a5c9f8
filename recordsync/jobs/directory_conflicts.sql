-- Normalised directory emails carrying several user ids, with the winning id.
WITH d AS (SELECT lower(regexp_replace(email, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) AS email_key, userid, seq FROM directory_users
           WHERE email IS NOT NULL AND userid IS NOT NULL AND regexp_replace(email, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '' AND regexp_replace(userid, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> ''),
a AS (SELECT email_key, list_sort(list_distinct(list(userid))) AS userids, count(*) AS rows,
             arg_max(userid, seq) AS faculty_id FROM d GROUP BY email_key)
SELECT email_key, userids, rows, faculty_id FROM a WHERE len(userids) > 1
