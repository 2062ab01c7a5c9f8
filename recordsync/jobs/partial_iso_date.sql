-- ISO dates of activity periods from partial parts.
SELECT uuid, CASE WHEN period.startDate.year IS NOT NULL AND coalesce(period.startDate.month, 1) BETWEEN 1 AND 12 AND coalesce(period.startDate.day, 1) BETWEEN 1 AND 31 THEN format('{:04d}-{:02d}-{:02d}', period.startDate.year, coalesce(period.startDate.month, 1), coalesce(period.startDate.day, 1)) ELSE '' END AS start_date, CASE WHEN period.endDate.year IS NOT NULL AND coalesce(period.endDate.month, 1) BETWEEN 1 AND 12 AND coalesce(period.endDate.day, 1) BETWEEN 1 AND 31 THEN format('{:04d}-{:02d}-{:02d}', period.endDate.year, coalesce(period.endDate.month, 1), coalesce(period.endDate.day, 1)) ELSE '' END AS end_date FROM activities
