-- Role labels of research-output contributors and grant participants.
WITH r AS (
  SELECT 'research_output' AS source, uuid, generate_subscripts(contributors, 1) AS sort_order,
         unnest(contributors).role.term['en_GB'] AS raw FROM research_outputs
  UNION ALL
  SELECT 'project', uuid, generate_subscripts(participants, 1), unnest(participants).role.term['en_GB'] FROM projects
  UNION ALL
  SELECT 'award', uuid, generate_subscripts(awardHolders, 1), unnest(awardHolders).role.term['en_GB'] FROM awards)
SELECT source, uuid, CAST(sort_order AS INTEGER) AS sort_order, raw,
       CASE WHEN source = 'research_output' THEN
              CASE WHEN upper(raw) IN ('EDITOR', 'GUEST_EDITOR') THEN 'Editor' ELSE 'Author' END
            ELSE CASE upper(raw) WHEN 'PI' THEN 'PI' WHEN 'COPI' THEN 'CoPI'
                                 WHEN 'COINVESTIGATOR' THEN 'COINVESTIGATOR' WHEN 'OTHER' THEN 'OTHER'
                                 ELSE 'Author' END END AS label
FROM r
