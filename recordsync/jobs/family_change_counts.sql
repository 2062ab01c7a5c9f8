-- Raw events per family and change type.
SELECT familySystemName, changeType, count(*) AS events FROM change_log GROUP BY ALL
