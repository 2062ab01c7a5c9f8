-- Canonical DOI link of the first electronic version.
WITH s AS (SELECT uuid, regexp_replace(electronicVersions[1].doi, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS d FROM research_outputs)
SELECT uuid, CASE WHEN starts_with(lower(d), 'https://doi.org/') OR starts_with(lower(d), 'http://doi.org/') THEN d
                  WHEN starts_with(d, '10.') THEN 'https://doi.org/' || d END AS canonical_doi
FROM s
