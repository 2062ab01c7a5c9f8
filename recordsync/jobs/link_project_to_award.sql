-- First award of the first non-empty cluster of every project.
SELECT uuid AS project_uuid,
       list_filter(awardClusters, lambda c: coalesce(len(c.containedAwards), 0) > 0)[1].containedAwards[1].uuid AS award_uuid
FROM projects
