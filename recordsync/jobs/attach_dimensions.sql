-- Publisher and event attributes of every research output.
WITH pub AS (SELECT uuid, name,
                    nullif(array_to_string(list_filter(list_transform(countries, lambda t: t.term['en_GB']), lambda v: v IS NOT NULL), '; '), '') AS country
             FROM venues WHERE kind = 'publisher'),
ev AS (SELECT * FROM venues WHERE kind = 'event')
SELECT r.uuid, pub.name AS publisher_name, pub.country AS publisher_country, ev.type.term['en_GB'] AS event_type,
       ev.title['en_GB'] AS event_title, ev.city AS event_city, ev.country.term['en_GB'] AS event_country,
       ev.lifecycle.startDate AS event_start, ev.lifecycle.endDate AS event_end
FROM research_outputs r LEFT JOIN pub ON pub.uuid = r.publisher.uuid LEFT JOIN ev ON ev.uuid = r.event.uuid
