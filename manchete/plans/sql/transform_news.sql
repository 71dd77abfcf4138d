-- Cleaned, dated, distinct headlines of the whole landed hit table,
-- resolved against the latest extract day.
WITH run AS (SELECT max(extract_date) AS d FROM raw_hits),
hits AS (
  SELECT coalesce(trim(title, ' '), '') AS title,
         coalesce(trim(link, ' '), '') AS link,
         coalesce(trim(img, ' '), '') AS img,
         coalesce(trim(media, ' '), '') AS media,
         coalesce(trim(reporter, ' '), '') AS reporter,
         stock,
         coalesce(trim(date, ' '), '') AS label
  FROM raw_hits
  WHERE title IS NOT NULL AND title <> ''
),
parts AS (
  SELECT h.*, run.d,
         regexp_extract(label, '(\d{1,2}) de (\w+)\.', 1) AS dd,
         CASE regexp_extract(label, '\d{1,2} de (\w+)\.', 1)
           WHEN 'jan' THEN '01' WHEN 'fev' THEN '02' WHEN 'mar' THEN '03'
           WHEN 'abr' THEN '04' WHEN 'mai' THEN '05' WHEN 'jun' THEN '06'
           WHEN 'jul' THEN '07' WHEN 'ago' THEN '08' WHEN 'set' THEN '09'
           WHEN 'out' THEN '10' WHEN 'nov' THEN '11' WHEN 'dez' THEN '12'
         END AS mm,
         CASE WHEN regexp_extract(label, '\d{1,2} de \w+\. de (\d+)', 1) = ''
              THEN CAST(year(run.d) AS VARCHAR)
              ELSE regexp_extract(label, '\d{1,2} de \w+\. de (\d+)', 1) END AS yy,
         TRY_CAST(NULLIF(regexp_extract(label, '(\d+) dias atrás', 1), '') AS INTEGER) AS ndays
  FROM hits h, run
)
SELECT DISTINCT title, link, img, media, reporter, stock,
       CASE WHEN regexp_matches(label, '\d+ (horas|minutos|hora) atrás') THEN d
            WHEN label = 'Ontem' THEN d - 1
            WHEN ndays IS NOT NULL THEN d - ndays
            WHEN length(yy) >= 4 THEN TRY_CAST(yy || '-' || mm || '-' || lpad(dd, 2, '0') AS DATE)
       END AS Formatted_Date,
       d AS process_date
FROM parts
