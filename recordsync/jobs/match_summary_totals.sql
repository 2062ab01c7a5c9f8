-- Counter totals of the Scholarly Activities runs on 2026-07-06.
WITH f AS (SELECT *, coalesce(try_strptime(regexp_replace(run_date, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d')::DATE, CASE WHEN regexp_full_match(regexp_replace(run_date, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '^[0-9]{8}$') THEN try_strptime(regexp_replace(run_date, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '%Y%m%d')::DATE END) AS run_day FROM run_summaries WHERE lower(regexp_replace(scope, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) = lower('Scholarly Activities') AND coalesce(try_strptime(regexp_replace(run_date, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d')::DATE, CASE WHEN regexp_full_match(regexp_replace(run_date, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '^[0-9]{8}$') THEN try_strptime(regexp_replace(run_date, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '%Y%m%d')::DATE END) = DATE '2026-07-06'),
t AS (SELECT CAST(trunc(coalesce(sum(coalesce((CASE WHEN regexp_full_match(regexp_replace(total_source, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(regexp_replace(total_source, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END), 0)), 0)) AS BIGINT) AS total_source, CAST(trunc(coalesce(sum(coalesce((CASE WHEN regexp_full_match(regexp_replace(total_target, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(regexp_replace(total_target, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END), 0)), 0)) AS BIGINT) AS total_target, CAST(trunc(coalesce(sum(coalesce((CASE WHEN regexp_full_match(regexp_replace(matched, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(regexp_replace(matched, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END), 0)), 0)) AS BIGINT) AS matched, CAST(trunc(coalesce(sum(coalesce((CASE WHEN regexp_full_match(regexp_replace(unmatched, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(regexp_replace(unmatched, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END), 0)), 0)) AS BIGINT) AS unmatched, CAST(trunc(coalesce(sum(coalesce((CASE WHEN regexp_full_match(regexp_replace(no_facultyid_skipped, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(regexp_replace(no_facultyid_skipped, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END), 0)), 0)) AS BIGINT) AS no_facultyid_skipped, CAST(trunc(coalesce(sum(coalesce((CASE WHEN regexp_full_match(regexp_replace(cross_type_removed, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(regexp_replace(cross_type_removed, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END), 0)), 0)) AS BIGINT) AS cross_type_removed, CAST(trunc(coalesce(sum(coalesce((CASE WHEN regexp_full_match(regexp_replace(cross_type_matched, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(regexp_replace(cross_type_matched, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END), 0)), 0)) AS BIGINT) AS cross_type_matched, CAST(trunc(coalesce(sum(coalesce((CASE WHEN regexp_full_match(regexp_replace(had_candidate_below_threshold, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(regexp_replace(had_candidate_below_threshold, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END), 0)), 0)) AS BIGINT) AS had_candidate_below_threshold, CAST(trunc(coalesce(sum(coalesce((CASE WHEN regexp_full_match(regexp_replace(no_candidate, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(regexp_replace(no_candidate, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END), 0)), 0)) AS BIGINT) AS no_candidate, CAST(trunc(coalesce(sum(coalesce((CASE WHEN regexp_full_match(regexp_replace(initial_step3, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(regexp_replace(initial_step3, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END), 0)), 0)) AS BIGINT) AS initial_step3, CAST(trunc(coalesce(sum(coalesce((CASE WHEN regexp_full_match(regexp_replace(exported_step3, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(regexp_replace(exported_step3, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END), 0)), 0)) AS BIGINT) AS exported_step3, arg_min(threshold_used, seq) FILTER (WHERE threshold_used IS NOT NULL) AS threshold_used FROM f)
SELECT total_source, total_target, matched, unmatched, no_facultyid_skipped, cross_type_removed, cross_type_matched, had_candidate_below_threshold, no_candidate, initial_step3, exported_step3, CASE WHEN total_source = 0 THEN NULL ELSE matched / total_source END AS match_rate, threshold_used FROM t
