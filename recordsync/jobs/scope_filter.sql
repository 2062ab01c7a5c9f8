-- Events of the families in any scope, labelled with the scope.
SELECT seq, CASE familySystemName WHEN 'ResearchOutput' THEN 'Scholarly Activities' WHEN 'Project' THEN 'Grants' WHEN 'Award' THEN 'Grants' WHEN 'Activity' THEN 'Custom Sections' END AS scope, uuid, changeType, familySystemName, version
FROM change_log
WHERE familySystemName IN ('ResearchOutput', 'Project', 'Award', 'Activity')
