-- Per scope, the last event of each record among those after the scope's last committed cursor.
WITH s AS (SELECT CASE familySystemName WHEN 'ResearchOutput' THEN 'Scholarly Activities' WHEN 'Project' THEN 'Grants'
                       WHEN 'Award' THEN 'Grants' WHEN 'Activity' THEN 'Custom Sections' END AS scope, *
           FROM change_log),
cur AS (SELECT scope, last_seq FROM ingest_cursors QUALIFY row_number() OVER (PARTITION BY scope ORDER BY commit_no DESC) = 1),
unread AS (SELECT s.* FROM s LEFT JOIN cur USING (scope) WHERE s.scope IS NOT NULL
           AND CASE WHEN last_seq IS NULL THEN ts >= TIMESTAMPTZ '2026-07-15 00:00:00+00' ELSE seq > last_seq END),
newest AS (SELECT * FROM unread QUALIFY row_number() OVER (PARTITION BY scope, uuid ORDER BY seq DESC) = 1)
SELECT scope, uuid, changeType, familySystemName, version, seq FROM newest
WHERE changeType = 'DELETE' OR (scope = 'Grants' AND changeType IN ('CREATE', 'UPDATE'))
