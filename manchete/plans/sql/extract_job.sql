-- The latest response day's hits: each listed ticker's latest status-200 response, parsed by key.
WITH day AS (SELECT max(extract_date) AS d FROM search_responses),
r AS (
  SELECT DISTINCT s.* FROM search_responses s, day
  WHERE s.extract_date = day.d AND s.http_status = 200 AND s.stock IN (SELECT stock FROM watchlist)
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY stock ORDER BY fetched_at DESC, response_id DESC) AS rn FROM r
  ) WHERE rn = 1 AND json_valid(payload) AND json_type(payload) = 'ARRAY'
),
el AS (SELECT stock, extract_date, unnest(range(CAST(json_array_length(payload) AS BIGINT))) AS i, payload FROM latest),
obj AS (SELECT stock, extract_date, i, json_extract(payload, '$[' || i || ']') AS e FROM el)
SELECT stock, extract_date, CAST(i + 1 AS INTEGER) AS hit_rank,
       CASE json_type(e, '$.title') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(e, '$.title') ELSE CAST(json_extract(e, '$.title') AS VARCHAR) END AS title,
       CASE json_type(e, '$.date') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(e, '$.date') ELSE CAST(json_extract(e, '$.date') AS VARCHAR) END AS date,
       CASE json_type(e, '$.link') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(e, '$.link') ELSE CAST(json_extract(e, '$.link') AS VARCHAR) END AS link,
       CASE json_type(e, '$.img') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(e, '$.img') ELSE CAST(json_extract(e, '$.img') AS VARCHAR) END AS img,
       CASE json_type(e, '$.media') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(e, '$.media') ELSE CAST(json_extract(e, '$.media') AS VARCHAR) END AS media,
       CASE json_type(e, '$.reporter') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(e, '$.reporter') ELSE CAST(json_extract(e, '$.reporter') AS VARCHAR) END AS reporter
FROM obj WHERE json_type(e) = 'OBJECT'
