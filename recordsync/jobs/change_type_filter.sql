-- Last events kept by the scope's allow-list, applied after compaction.
WITH s AS (SELECT CASE familySystemName WHEN 'ResearchOutput' THEN 'Scholarly Activities' WHEN 'Project' THEN 'Grants' WHEN 'Award' THEN 'Grants' WHEN 'Activity' THEN 'Custom Sections' END AS scope, * FROM change_log
           WHERE familySystemName IN ('ResearchOutput', 'Project', 'Award', 'Activity')),
l AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY scope, uuid ORDER BY seq DESC) = 1)
SELECT scope, uuid, changeType, seq FROM l
WHERE (scope = 'Grants' AND changeType IN ('CREATE', 'UPDATE', 'DELETE'))
   OR (scope <> 'Grants' AND changeType = 'DELETE')
