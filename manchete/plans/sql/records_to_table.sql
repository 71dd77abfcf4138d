-- One row per hit object of every valid JSON array payload, fields bound by key name.
WITH r AS (SELECT DISTINCT * FROM search_responses),
arr AS (
  SELECT response_id, stock, extract_date, payload FROM r
  WHERE json_valid(payload) AND json_type(payload) = 'ARRAY'
),
el AS (
  SELECT response_id, stock, extract_date,
         unnest(range(CAST(json_array_length(payload) AS BIGINT))) AS i, payload
  FROM arr
),
obj AS (
  SELECT response_id, stock, extract_date, i, json_extract(payload, '$[' || i || ']') AS e
  FROM el
)
SELECT response_id, CAST(i + 1 AS INTEGER) AS hit_rank, stock, extract_date,
       CASE json_type(e, '$.title') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(e, '$.title') ELSE CAST(json_extract(e, '$.title') AS VARCHAR) END AS title,
       CASE json_type(e, '$.date') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(e, '$.date') ELSE CAST(json_extract(e, '$.date') AS VARCHAR) END AS date,
       CASE json_type(e, '$.link') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(e, '$.link') ELSE CAST(json_extract(e, '$.link') AS VARCHAR) END AS link,
       CASE json_type(e, '$.img') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(e, '$.img') ELSE CAST(json_extract(e, '$.img') AS VARCHAR) END AS img,
       CASE json_type(e, '$.media') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(e, '$.media') ELSE CAST(json_extract(e, '$.media') AS VARCHAR) END AS media,
       CASE json_type(e, '$.reporter') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(e, '$.reporter') ELSE CAST(json_extract(e, '$.reporter') AS VARCHAR) END AS reporter
FROM obj
WHERE json_type(e) = 'OBJECT'
