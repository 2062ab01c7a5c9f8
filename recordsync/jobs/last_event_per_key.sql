-- Last event by arrival order per scope and record.
WITH s AS (SELECT CASE familySystemName WHEN 'ResearchOutput' THEN 'Scholarly Activities' WHEN 'Project' THEN 'Grants' WHEN 'Award' THEN 'Grants' WHEN 'Activity' THEN 'Custom Sections' END AS scope, * FROM change_log
           WHERE familySystemName IN ('ResearchOutput', 'Project', 'Award', 'Activity'))
SELECT scope, uuid, changeType, familySystemName, version, seq FROM s
QUALIFY row_number() OVER (PARTITION BY scope, uuid ORDER BY seq DESC) = 1
