-- Status date MM/dd/yyyy from the status entry of each research output.
WITH s AS (SELECT uuid, coalesce(list_filter(publicationStatuses, lambda x: x.current)[1], publicationStatuses[1]).publicationDate AS pd FROM research_outputs)
SELECT uuid,
       CASE WHEN pd.year BETWEEN 1 AND 9999 AND coalesce(pd.month, 1) BETWEEN 1 AND 12
                 AND coalesce(pd.day, 1) BETWEEN 1 AND 31
            THEN strftime(try_cast(format('{:04d}-{:02d}-{:02d}', pd.year, coalesce(pd.month, 1), coalesce(pd.day, 1)) AS DATE), '%m/%d/%Y')
       END AS status_date
FROM s
