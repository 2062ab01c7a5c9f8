-- Raw events per family.
SELECT familySystemName, count(*) AS events FROM change_log GROUP BY ALL ORDER BY events DESC
