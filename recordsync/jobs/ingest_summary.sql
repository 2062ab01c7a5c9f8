-- Per-scope raw and unique events with counts of allowed last-event types.
WITH scopes(scope) AS (VALUES ('Scholarly Activities'), ('Grants'), ('Custom Sections')),
s AS (SELECT CASE familySystemName WHEN 'ResearchOutput' THEN 'Scholarly Activities' WHEN 'Project' THEN 'Grants' WHEN 'Award' THEN 'Grants' WHEN 'Activity' THEN 'Custom Sections' END AS scope, * FROM change_log
      WHERE familySystemName IN ('ResearchOutput', 'Project', 'Award', 'Activity')),
raw AS (SELECT scope, count(*) AS raw_events, count(DISTINCT uuid) AS unique_events FROM s GROUP BY scope),
l AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY scope, uuid ORDER BY seq DESC) = 1),
a AS (SELECT scope, changeType, count(*) AS count FROM l
      WHERE (scope = 'Grants' AND changeType IN ('CREATE', 'UPDATE', 'DELETE'))
         OR (scope <> 'Grants' AND changeType = 'DELETE') GROUP BY ALL)
SELECT sc.scope, coalesce(raw.raw_events, 0) AS raw_events, coalesce(raw.unique_events, 0) AS unique_events,
       a.changeType, coalesce(a.count, 0) AS count
FROM scopes sc LEFT JOIN raw USING (scope) LEFT JOIN a USING (scope)
