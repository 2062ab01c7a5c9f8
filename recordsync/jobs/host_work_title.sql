-- Larger-work title 'title: subtitle' of the non-blank parts.
WITH s AS (SELECT uuid, hostPublicationTitle.value AS t, hostPublicationSubTitle.value AS st FROM research_outputs)
SELECT uuid, nullif(concat_ws(': ', CASE WHEN t IS NOT NULL AND regexp_replace(t, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '' THEN t END,
                                     CASE WHEN st IS NOT NULL AND regexp_replace(st, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') <> '' THEN st END), '') AS host_work_title
FROM s
