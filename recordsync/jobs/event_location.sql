-- 'city, country' of every event venue.
WITH s AS (SELECT uuid, regexp_replace(city, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS c, regexp_replace(country.term['en_GB'], '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS k FROM venues WHERE kind = 'event')
SELECT uuid, nullif(concat_ws(', ', CASE WHEN c <> '' AND c <> 'nan' THEN c END,
                                    CASE WHEN k <> '' AND k <> 'nan' THEN k END), '') AS location FROM s
