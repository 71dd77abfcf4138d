-- Keys seen in hit objects of valid array payloads, against the nine expected keys.
WITH r AS (SELECT DISTINCT response_id, payload FROM search_responses),
arr AS (SELECT response_id, payload FROM r WHERE json_valid(payload) AND json_type(payload) = 'ARRAY'),
el AS (SELECT response_id, unnest(json_extract(payload, '$[*]')) AS e FROM arr),
k AS (SELECT response_id, unnest(list_distinct(json_keys(e))) AS key_name FROM el WHERE json_type(e) = 'OBJECT'),
seen AS (SELECT key_name, count(*) AS objects, count(DISTINCT response_id) AS responses FROM k GROUP BY key_name),
exp AS (SELECT unnest(['title', 'media', 'date', 'datetime', 'desc', 'link', 'img', 'site', 'reporter']) AS key_name)
SELECT key_name, CAST(coalesce(objects, 0) AS BIGINT) AS objects, CAST(coalesce(responses, 0) AS BIGINT) AS responses,
       key_name IN ('title', 'media', 'date', 'datetime', 'desc', 'link', 'img', 'site', 'reporter') AS expected
FROM seen FULL OUTER JOIN exp USING (key_name)
