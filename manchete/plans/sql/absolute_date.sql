-- Calendar date written in each distinct label, for the latest extract day.
WITH run AS (SELECT max(extract_date) AS d FROM raw_hits),
lab AS (SELECT DISTINCT date AS label FROM raw_hits),
p AS (
  SELECT label, l, d,
         regexp_extract(l, '(\d{1,2}) de (\w+)\.', 1) AS dd,
         regexp_extract(l, '\d{1,2} de (\w+)\.', 1) AS mon,
         CASE regexp_extract(l, '\d{1,2} de (\w+)\.', 1) WHEN 'jan' THEN '01' WHEN 'fev' THEN '02' WHEN 'mar' THEN '03' WHEN 'abr' THEN '04' WHEN 'mai' THEN '05' WHEN 'jun' THEN '06' WHEN 'jul' THEN '07' WHEN 'ago' THEN '08' WHEN 'set' THEN '09' WHEN 'out' THEN '10' WHEN 'nov' THEN '11' WHEN 'dez' THEN '12' END AS mm,
         regexp_extract(l, '\d{1,2} de \w+\. de (\d+)', 1) AS yy_written,
         CASE WHEN regexp_extract(l, '\d{1,2} de \w+\. de (\d+)', 1) = '' THEN CAST(year(d) AS VARCHAR)
              ELSE regexp_extract(l, '\d{1,2} de \w+\. de (\d+)', 1) END AS yy,
         regexp_matches(l, '\d+ (horas|minutos|hora) atrás') AS same_day,
         TRY_CAST(NULLIF(regexp_extract(l, '(\d+) dias atrás', 1), '') AS INTEGER) AS ndays,
         regexp_matches(l, '(\d{1,2}) de (\w+)\.') AS has_abs,
         regexp_matches(l, '\d{1,2} de \w+\. de (\d+)') AS has_year
  FROM (SELECT label, coalesce(trim(label, ' '), '') AS l FROM lab), run
)
SELECT label, CASE WHEN length(yy) >= 4 THEN TRY_CAST(yy || '-' || mm || '-' || lpad(dd, 2, '0') AS DATE) END AS abs_date
FROM p
