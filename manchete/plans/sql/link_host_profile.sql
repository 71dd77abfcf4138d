-- Rows, https rows and tickers per link host.
WITH h AS (
  SELECT CASE WHEN starts_with(link, 'http://') OR starts_with(link, 'https://')
              THEN lower(regexp_extract(link, '^https?://([^/?#]*)', 1)) ELSE '' END AS host,
         link, stock
  FROM processed_headlines
)
SELECT host, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE starts_with(link, 'https://')) AS BIGINT) AS https_rows,
       CAST(count(DISTINCT stock) AS BIGINT) AS tickers
FROM h GROUP BY host
