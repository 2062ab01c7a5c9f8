-- Rows of the newest UTC day of the feed.
WITH r AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS run_date, * FROM change_log)
SELECT run_date, seq, uuid, changeType, familySystemName FROM r
WHERE run_date = (SELECT max(run_date) FROM r)
