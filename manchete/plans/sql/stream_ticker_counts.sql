-- Per ticker-day: distinct hits landed before midnight of extract day + 3, and the later ones.
WITH h AS (SELECT DISTINCT run_id, hit_rank, stock, extract_date, landed_at FROM raw_hits),
c AS (
  SELECT stock, extract_date,
         CAST(count(*) FILTER (WHERE landed_at < CAST(extract_date + 3 AS TIMESTAMP)) AS BIGINT) AS hits,
         CAST(count(*) FILTER (WHERE NOT (landed_at < CAST(extract_date + 3 AS TIMESTAMP))) AS BIGINT) AS dropped
  FROM h GROUP BY stock, extract_date
)
SELECT * FROM c WHERE hits > 0
