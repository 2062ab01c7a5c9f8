-- Number of pages, else the cleaned pages text.
WITH s AS (SELECT uuid, regexp_replace(CAST(numberOfPages AS VARCHAR), '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS n, regexp_replace(pages, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS p FROM research_outputs)
SELECT uuid, CASE WHEN n IS NOT NULL AND lower(n) NOT IN ('', 'nan', 'none') THEN n
                  WHEN p IS NULL OR lower(p) IN ('', 'nan', 'none') THEN '' ELSE p END AS page
FROM s
