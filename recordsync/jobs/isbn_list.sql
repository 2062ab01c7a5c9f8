-- First electronic and first print ISBN, cleaned and joined.
WITH s AS (SELECT uuid, regexp_replace(electronicISBNs[1], '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS e, regexp_replace(printISBNs[1], '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS p FROM research_outputs)
SELECT uuid, nullif(concat_ws('; ', CASE WHEN e <> '' AND e <> 'nan' THEN e END,
                                    CASE WHEN p <> '' AND p <> 'nan' THEN p END), '') AS isbn
FROM s
