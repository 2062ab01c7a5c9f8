-- Display name 'Last, First Middle' of every person.
WITH s AS (SELECT uuid, nullif(regexp_replace(name.firstName, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '') AS f, nullif(regexp_replace(name.middleName, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '') AS m,
                  nullif(regexp_replace(name.lastName, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '') AS l FROM persons)
SELECT uuid, nullif(concat_ws(', ', l, nullif(concat_ws(' ', f, m), '')), '') AS display_name FROM s
