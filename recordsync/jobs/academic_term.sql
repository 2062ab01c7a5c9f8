-- Academic term and year of the status date.
WITH s AS (SELECT uuid, coalesce(list_filter(publicationStatuses, lambda x: x.current)[1], publicationStatuses[1]).publicationDate AS pd FROM research_outputs)
SELECT uuid, CASE WHEN pd.year IS NULL OR pd.month IS NULL THEN ''
                  ELSE CASE WHEN pd.month BETWEEN 1 AND 5 THEN 'Spring'
                            WHEN pd.month BETWEEN 6 AND 7 THEN 'Summer' ELSE 'Fall' END
                       || ' ' || CAST(pd.year AS VARCHAR) END AS academic_term
FROM s
