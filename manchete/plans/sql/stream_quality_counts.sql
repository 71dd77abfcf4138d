-- Per extract day: distinct hits, blank titles, non-https links and blank labels.
WITH h AS (SELECT DISTINCT * FROM raw_hits)
SELECT extract_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE title IS NULL OR title = '') AS BIGINT) AS null_title,
       CAST(count(*) FILTER (WHERE link IS NOT NULL AND NOT contains(link, 'https://')) AS BIGINT) AS bad_link,
       CAST(count(*) FILTER (WHERE coalesce(trim(date, ' '), '') = '') AS BIGINT) AS null_label
FROM h GROUP BY extract_date
