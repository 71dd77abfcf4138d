-- The latest response day processed after landing its responses as new runs.
WITH day AS (SELECT max(extract_date) AS d FROM search_responses),
listed AS (SELECT DISTINCT stock FROM watchlist),
r AS (
  SELECT DISTINCT s.* FROM search_responses s, day
  WHERE s.extract_date = day.d AND s.http_status = 200 AND s.stock IN (SELECT stock FROM listed)
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY stock ORDER BY fetched_at DESC, response_id DESC) AS rn FROM r
  ) WHERE rn = 1 AND json_valid(payload) AND json_type(payload) = 'ARRAY'
),
el AS (SELECT response_id, stock, extract_date, unnest(range(CAST(json_array_length(payload) AS BIGINT))) AS i, payload FROM latest),
obj AS (SELECT response_id, stock, extract_date, i, json_extract(payload, '$[' || i || ']') AS e FROM el),
resp_hits AS (
  SELECT response_id, stock, extract_date,
         CASE json_type(e, '$.title') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(e, '$.title') ELSE CAST(json_extract(e, '$.title') AS VARCHAR) END AS title,
         CASE json_type(e, '$.date') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(e, '$.date') ELSE CAST(json_extract(e, '$.date') AS VARCHAR) END AS date,
         CASE json_type(e, '$.link') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(e, '$.link') ELSE CAST(json_extract(e, '$.link') AS VARCHAR) END AS link,
         CASE json_type(e, '$.img') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(e, '$.img') ELSE CAST(json_extract(e, '$.img') AS VARCHAR) END AS img,
         CASE json_type(e, '$.media') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(e, '$.media') ELSE CAST(json_extract(e, '$.media') AS VARCHAR) END AS media,
         CASE json_type(e, '$.reporter') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(e, '$.reporter') ELSE CAST(json_extract(e, '$.reporter') AS VARCHAR) END AS reporter
  FROM obj WHERE json_type(e) = 'OBJECT'
),
cand AS (
  SELECT stock, run_id, started_at, 1 AS source FROM fetch_log, day
  WHERE extract_date = day.d AND status IN ('ok', 'empty') AND stock IN (SELECT stock FROM listed)
  UNION ALL
  SELECT stock, response_id, fetched_at, 0 FROM latest
),
win AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY stock ORDER BY started_at DESC, source DESC, run_id DESC) AS rn FROM cand
  ) WHERE rn = 1
),
combined AS (
  SELECT DISTINCT r.stock, r.title, r.date, r.link, r.img, r.media, r.reporter, r.run_id, r.hit_rank
  FROM raw_hits r, day
  WHERE r.extract_date = day.d AND r.run_id IN (SELECT run_id FROM win WHERE source = 1)
  UNION ALL
  SELECT h.stock, h.title, h.date, h.link, h.img, h.media, h.reporter, NULL, NULL FROM resp_hits h
  WHERE EXISTS (SELECT 1 FROM win w WHERE w.source = 0 AND w.run_id = h.response_id AND w.stock = h.stock)
),
hits AS (
  SELECT coalesce(trim(title, ' '), '') AS title, coalesce(trim(link, ' '), '') AS link,
         coalesce(trim(img, ' '), '') AS img, coalesce(trim(media, ' '), '') AS media,
         coalesce(trim(reporter, ' '), '') AS reporter, stock,
         coalesce(trim(date, ' '), '') AS l, (SELECT d FROM day) AS d
  FROM combined WHERE title IS NOT NULL AND title <> ''
),
p AS (SELECT *, regexp_extract(l, '(\d{1,2}) de (\w+)\.', 1) AS dd,
         regexp_extract(l, '\d{1,2} de (\w+)\.', 1) AS mon,
         CASE regexp_extract(l, '\d{1,2} de (\w+)\.', 1) WHEN 'jan' THEN '01' WHEN 'fev' THEN '02' WHEN 'mar' THEN '03' WHEN 'abr' THEN '04' WHEN 'mai' THEN '05' WHEN 'jun' THEN '06' WHEN 'jul' THEN '07' WHEN 'ago' THEN '08' WHEN 'set' THEN '09' WHEN 'out' THEN '10' WHEN 'nov' THEN '11' WHEN 'dez' THEN '12' END AS mm,
         regexp_extract(l, '\d{1,2} de \w+\. de (\d+)', 1) AS yy_written,
         CASE WHEN regexp_extract(l, '\d{1,2} de \w+\. de (\d+)', 1) = '' THEN CAST(year(d) AS VARCHAR)
              ELSE regexp_extract(l, '\d{1,2} de \w+\. de (\d+)', 1) END AS yy,
         regexp_matches(l, '\d+ (horas|minutos|hora) atrás') AS same_day,
         TRY_CAST(NULLIF(regexp_extract(l, '(\d+) dias atrás', 1), '') AS INTEGER) AS ndays,
         regexp_matches(l, '(\d{1,2}) de (\w+)\.') AS has_abs,
         regexp_matches(l, '\d{1,2} de \w+\. de (\d+)') AS has_year FROM hits)
SELECT DISTINCT title, link, img, media, reporter, stock, CASE WHEN same_day THEN d WHEN l = 'Ontem' THEN d - 1 WHEN ndays IS NOT NULL THEN d - ndays ELSE CASE WHEN length(yy) >= 4 THEN TRY_CAST(yy || '-' || mm || '-' || lpad(dd, 2, '0') AS DATE) END END AS Formatted_Date, d AS process_date
FROM p
