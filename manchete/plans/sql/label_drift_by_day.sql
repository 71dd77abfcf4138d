-- Per extract day and date-label rule: landed rows and rows left undated, each resolved against its own day.
WITH p AS (
  SELECT extract_date, l, extract_date AS d,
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
  FROM (SELECT extract_date, coalesce(trim(date, ' '), '') AS l FROM raw_hits)
)
SELECT extract_date, CASE WHEN same_day THEN 'same_day' WHEN l = 'Ontem' THEN 'yesterday' WHEN ndays IS NOT NULL THEN 'days_ago' WHEN has_abs AND has_year THEN 'absolute_with_year' WHEN has_abs THEN 'absolute_no_year' ELSE 'other' END AS label_case,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE (CASE WHEN same_day THEN d WHEN l = 'Ontem' THEN d - 1 WHEN ndays IS NOT NULL THEN d - ndays ELSE CASE WHEN length(yy) >= 4 THEN TRY_CAST(yy || '-' || mm || '-' || lpad(dd, 2, '0') AS DATE) END END) IS NULL) AS BIGINT) AS undated
FROM p
GROUP BY 1, 2
