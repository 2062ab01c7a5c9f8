-- Email-to-id index of the directory, highest seq winning.
SELECT email_key, faculty_id FROM (SELECT lower(regexp_replace(email, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) AS email_key, arg_max(userid, seq) AS faculty_id FROM directory_users WHERE email IS NOT NULL AND userid IS NOT NULL AND regexp_replace(email, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '' AND regexp_replace(userid, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '' GROUP BY 1)
