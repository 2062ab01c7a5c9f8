-- Changed, non-deleted keys missing from their family's record table.
WITH l AS (SELECT * FROM change_log
           WHERE familySystemName IN ('ResearchOutput', 'Project', 'Award', 'Activity')
           QUALIFY row_number() OVER (PARTITION BY uuid, familySystemName ORDER BY seq DESC) = 1),
k AS (SELECT uuid, 'ResearchOutput' AS f FROM research_outputs UNION ALL
      SELECT uuid, 'Activity' FROM activities UNION ALL
      SELECT uuid, 'Project' FROM projects UNION ALL
      SELECT uuid, 'Award' FROM awards)
SELECT uuid, familySystemName, changeType FROM l
WHERE changeType IS DISTINCT FROM 'DELETE'
  AND NOT EXISTS (SELECT 1 FROM k WHERE k.uuid = l.uuid AND k.f = l.familySystemName)
