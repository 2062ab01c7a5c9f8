-- Public-display flag from the visibility text.
SELECT uuid, CASE WHEN contains(upper(visibility.description['en_GB']), 'FREE') THEN 'Yes' ELSE 'No' END AS public
FROM research_outputs
