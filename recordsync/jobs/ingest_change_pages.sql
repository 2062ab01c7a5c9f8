-- Events of each page's last readable landing: one JSON object with a list of objects as items.
WITH v AS (SELECT landing_no, page_no, CASE WHEN json_valid(body) THEN body::JSON END AS page FROM change_pages),
r AS (SELECT landing_no, page_no, CAST(page->'$.items' AS JSON[]) AS items FROM v
      WHERE json_type(page) = 'OBJECT' AND json_type(page, '$.items') = 'ARRAY'),
ok AS (SELECT * FROM r WHERE len(list_filter(items, lambda i: json_type(i) IS DISTINCT FROM 'OBJECT')) = 0),
newest AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY page_no ORDER BY landing_no DESC) = 1),
e AS (SELECT page_no, landing_no, CAST(generate_subscripts(items, 1) AS INTEGER) AS item_pos, unnest(items) AS i FROM newest)
SELECT page_no, item_pos, landing_no, i->>'$.uuid' AS uuid, i->>'$.changeType' AS changeType,
       i->>'$.familySystemName' AS familySystemName, CAST(i->>'$.version' AS BIGINT) AS version
FROM e
