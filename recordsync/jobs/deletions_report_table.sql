-- Deletions run report rows: matching totals, deletes per scope and status.
WITH f AS (SELECT * FROM run_summaries
           WHERE lower(regexp_replace(scope, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) = lower('Scholarly Activities') AND coalesce(try_strptime(regexp_replace(run_date, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d')::DATE, CASE WHEN regexp_full_match(regexp_replace(run_date, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '^[0-9]{8}$') THEN try_strptime(regexp_replace(run_date, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '%Y%m%d')::DATE END) = DATE '2026-07-06'),
t AS (SELECT count(*) AS n_rows,
             CAST(trunc(coalesce(sum(coalesce((CASE WHEN regexp_full_match(regexp_replace(total_source, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(regexp_replace(total_source, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END), 0)), 0)) AS BIGINT) AS total_source,
             CAST(trunc(coalesce(sum(coalesce((CASE WHEN regexp_full_match(regexp_replace(matched, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(regexp_replace(matched, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END), 0)), 0)) AS BIGINT) AS matched,
             CAST(trunc(coalesce(sum(coalesce((CASE WHEN regexp_full_match(regexp_replace(exported_step3, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(regexp_replace(exported_step3, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END), 0)), 0)) AS BIGINT) AS exported,
             CAST(trunc(coalesce(sum(coalesce((CASE WHEN regexp_full_match(regexp_replace(no_facultyid_skipped, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(regexp_replace(no_facultyid_skipped, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END), 0)), 0)) AS BIGINT) AS skipped FROM f),
sl AS (SELECT * FROM (SELECT CASE familySystemName WHEN 'ResearchOutput' THEN 'Scholarly Activities' WHEN 'Project' THEN 'Grants' WHEN 'Award' THEN 'Grants' WHEN 'Activity' THEN 'Custom Sections' END AS scope, uuid, changeType, seq FROM change_log
                      WHERE familySystemName IN ('ResearchOutput', 'Project', 'Award', 'Activity'))
       QUALIFY row_number() OVER (PARTITION BY scope, uuid ORDER BY seq DESC) = 1),
d AS (SELECT scope, count(*) AS n FROM sl WHERE changeType = 'DELETE' AND scope IN ('Scholarly Activities', 'Custom Sections')
      GROUP BY scope),
mx AS (SELECT max(n) AS top FROM d)
SELECT 'totals' AS section, 'evaluated' AS item, CAST(NULL AS VARCHAR) AS change_type,
       CASE WHEN n_rows > 0 THEN total_source END AS count, CAST(NULL AS BIGINT) AS pct, CAST(NULL AS DOUBLE) AS rate,
       CAST(NULL AS VARCHAR) AS title FROM t
UNION ALL SELECT 'totals', 'matched', NULL, CASE WHEN n_rows > 0 THEN matched END, NULL,
                 CASE WHEN total_source = 0 THEN NULL ELSE matched / total_source END, NULL FROM t
UNION ALL SELECT 'totals', 'exported', NULL, CASE WHEN n_rows > 0 THEN exported END, NULL, NULL, NULL FROM t
UNION ALL SELECT 'totals', 'deleted', NULL, coalesce(sum(n), 0), NULL, NULL, NULL FROM d
UNION ALL SELECT 'deletions', scope, NULL, n,
                 CAST(CASE WHEN (SELECT top FROM mx) > 0 THEN round_even(n * 100.0 / (SELECT top FROM mx), 0) ELSE 0 END AS BIGINT),
                 NULL, NULL FROM d
UNION ALL SELECT 'status', CASE WHEN n_rows = 0 OR skipped > 0 THEN 'Completed with warnings' ELSE 'Completed' END,
                 NULL, NULL, NULL, NULL, NULL FROM t
