-- NULL counts of the six text columns of the landed hits.
SELECT 'title' AS column_name, CAST(count(*) AS BIGINT) AS element_count, CAST(count(*) FILTER (WHERE title IS NULL) AS BIGINT) AS null_count, count(*) FILTER (WHERE title IS NULL) = 0 AS success FROM raw_hits
UNION ALL
SELECT 'date' AS column_name, CAST(count(*) AS BIGINT) AS element_count, CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS null_count, count(*) FILTER (WHERE date IS NULL) = 0 AS success FROM raw_hits
UNION ALL
SELECT 'link' AS column_name, CAST(count(*) AS BIGINT) AS element_count, CAST(count(*) FILTER (WHERE link IS NULL) AS BIGINT) AS null_count, count(*) FILTER (WHERE link IS NULL) = 0 AS success FROM raw_hits
UNION ALL
SELECT 'img' AS column_name, CAST(count(*) AS BIGINT) AS element_count, CAST(count(*) FILTER (WHERE img IS NULL) AS BIGINT) AS null_count, count(*) FILTER (WHERE img IS NULL) = 0 AS success FROM raw_hits
UNION ALL
SELECT 'media' AS column_name, CAST(count(*) AS BIGINT) AS element_count, CAST(count(*) FILTER (WHERE media IS NULL) AS BIGINT) AS null_count, count(*) FILTER (WHERE media IS NULL) = 0 AS success FROM raw_hits
UNION ALL
SELECT 'reporter' AS column_name, CAST(count(*) AS BIGINT) AS element_count, CAST(count(*) FILTER (WHERE reporter IS NULL) AS BIGINT) AS null_count, count(*) FILTER (WHERE reporter IS NULL) = 0 AS success FROM raw_hits
