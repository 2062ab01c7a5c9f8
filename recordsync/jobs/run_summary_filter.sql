-- Matching-run rows of the Grants scope on 2026-07-06.
SELECT seq, run_day, type, total_source, matched, no_facultyid_skipped FROM (SELECT *, coalesce(try_strptime(regexp_replace(run_date, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d')::DATE, CASE WHEN regexp_full_match(regexp_replace(run_date, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '^[0-9]{8}$') THEN try_strptime(regexp_replace(run_date, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '%Y%m%d')::DATE END) AS run_day FROM run_summaries WHERE lower(regexp_replace(scope, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) = lower('Grants') AND coalesce(try_strptime(regexp_replace(run_date, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d')::DATE, CASE WHEN regexp_full_match(regexp_replace(run_date, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '^[0-9]{8}$') THEN try_strptime(regexp_replace(run_date, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '%Y%m%d')::DATE END) = DATE '2026-07-06')
