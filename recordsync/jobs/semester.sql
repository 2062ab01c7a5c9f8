-- Semester label from the status month and day.
WITH s AS (SELECT uuid, coalesce(list_filter(publicationStatuses, lambda x: x.current)[1], publicationStatuses[1]).publicationDate AS pd FROM research_outputs)
SELECT uuid, CASE WHEN pd.day IS NULL THEN ''
                  WHEN pd.month IN (5, 7) THEN 'Summer'
                  WHEN pd.month IN (8, 12) THEN 'Fall'
                  WHEN pd.month IN (1, 4) THEN 'Spring' ELSE '' END AS semester
FROM s
