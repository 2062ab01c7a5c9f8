-- Managing and member-of organisation names of every activity.
WITH o AS (SELECT uuid AS org_uuid, arg_max(name['en_GB'], CASE WHEN kind = 'external' THEN 1 ELSE 0 END) AS org_name FROM organisations GROUP BY uuid),
a AS (SELECT uuid, managingOrganization.uuid AS mo,
             coalesce(memberOf.externalOrganization.uuid, memberOf.organization.uuid) AS member_of_uuid FROM activities),
n AS (SELECT a.uuid, o1.org_name AS managing_organization, a.member_of_uuid, o2.org_name AS member_of_name
      FROM a LEFT JOIN o o1 ON o1.org_uuid = a.mo LEFT JOIN o o2 ON o2.org_uuid = a.member_of_uuid)
SELECT uuid, managing_organization, member_of_uuid, member_of_name FROM n
