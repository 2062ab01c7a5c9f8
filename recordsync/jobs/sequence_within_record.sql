-- Position of each snapshot author within its record by seq.
WITH sa AS (SELECT uuid, unnest(authors).seq AS seq FROM base_snapshot)
SELECT uuid, seq, CAST(row_number() OVER (PARTITION BY uuid ORDER BY seq) AS INTEGER) AS position FROM sa
