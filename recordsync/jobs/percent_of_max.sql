-- Count per family and change type as a rounded share of the family's largest.
WITH c AS (SELECT familySystemName, changeType, count(*) AS count FROM change_log GROUP BY ALL)
SELECT familySystemName, changeType, count,
       CAST(CASE WHEN max(count) OVER (PARTITION BY familySystemName) > 0
            THEN round_even(count * 100.0 / max(count) OVER (PARTITION BY familySystemName), 0)
            ELSE 0 END AS BIGINT) AS pct
FROM c
