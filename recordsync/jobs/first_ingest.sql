-- Last event of every record changed since the later of its scope's cutoff and the oldest date kept.
WITH starts AS (SELECT 'Scholarly Activities' AS scope, DATE '2026-07-23' AS start_date UNION ALL SELECT 'Grants', DATE '2026-07-02'),
events AS (SELECT CASE WHEN familySystemName = 'ResearchOutput' THEN 'Scholarly Activities'
                       WHEN familySystemName IN ('Project', 'Award') THEN 'Grants' END AS scope, * FROM change_log)
SELECT DISTINCT ON (scope, uuid) scope, uuid, start_date, changeType, familySystemName, version, seq
FROM events JOIN starts USING (scope) WHERE ts >= start_date ORDER BY scope, uuid, seq DESC
