-- Events kept per scope from the clamped start date (cutoff 2026-06-11, as of 2026-07-23).
WITH p AS (SELECT greatest(DATE '2026-06-11', DATE '2026-07-23' - INTERVAL 29 DAY)::DATE AS start_date),
s AS (SELECT CASE familySystemName WHEN 'ResearchOutput' THEN 'Scholarly Activities' WHEN 'Project' THEN 'Grants' WHEN 'Award' THEN 'Grants' WHEN 'Activity' THEN 'Custom Sections' END AS scope, * FROM change_log
      WHERE familySystemName IN ('ResearchOutput', 'Project', 'Award', 'Activity'))
SELECT scope, p.start_date, CAST(p.start_date - DATE '2026-06-11' AS INTEGER) AS gap_days,
       CAST(sum(CASE WHEN timezone('UTC', ts) >= p.start_date::TIMESTAMP AND timezone('UTC', ts) < TIMESTAMP '2026-07-24 00:00:00' THEN 1 ELSE 0 END) AS BIGINT) AS events_kept
FROM s, p GROUP BY scope, p.start_date
