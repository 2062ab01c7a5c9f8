-- Month name and year of the status date.
WITH s AS (SELECT uuid, coalesce(list_filter(publicationStatuses, lambda x: x.current)[1], publicationStatuses[1]).publicationDate AS pd FROM research_outputs)
SELECT uuid, CASE WHEN pd.year IS NULL OR pd.month IS NULL OR pd.month NOT BETWEEN 1 AND 12 THEN ''
                  ELSE (['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August',
                         'September', 'October', 'November', 'December'])[pd.month] || ' ' || CAST(pd.year AS VARCHAR)
             END AS month_year
FROM s
