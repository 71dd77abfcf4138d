-- Every logged day's processed snapshot, each resolved against its own day.
WITH standing AS (
  SELECT stock, extract_date, run_id, status, hits_reported FROM (
    SELECT *, row_number() OVER (PARTITION BY stock, extract_date ORDER BY started_at DESC, run_id DESC) AS rn
    FROM fetch_log WHERE status IN ('ok', 'empty')
  ) WHERE rn = 1
),
listed AS (SELECT DISTINCT stock FROM watchlist),
combined AS (
  SELECT DISTINCT r.stock, r.extract_date, r.run_id, r.hit_rank, r.title, r.date, r.link, r.img, r.media, r.reporter
  FROM raw_hits r
  WHERE r.run_id IN (SELECT run_id FROM standing JOIN listed USING (stock) )
),
hits AS (
  SELECT coalesce(trim(title, ' '), '') AS title, coalesce(trim(link, ' '), '') AS link,
         coalesce(trim(img, ' '), '') AS img, coalesce(trim(media, ' '), '') AS media,
         coalesce(trim(reporter, ' '), '') AS reporter, stock,
         coalesce(trim(date, ' '), '') AS l, extract_date AS d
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
