-- Project holding each award's cluster.
SELECT a.uuid AS award_uuid, o.project_uuid FROM awards a LEFT JOIN (SELECT cl.uuid AS cluster_uuid, arg_min(uuid, systemId) AS project_uuid FROM (SELECT uuid, systemId, unnest(awardClusters) AS cl FROM projects) WHERE cl.uuid IS NOT NULL GROUP BY 1) o ON o.cluster_uuid = a.cluster.uuid
