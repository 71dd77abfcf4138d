-- Per ticker: the lag values at ranks ceil(0.5 n) and ceil(0.9 n) of its sorted publication lags.
WITH l AS (
  SELECT stock, CAST(process_date - Formatted_Date AS INTEGER) AS lag FROM processed_headlines
  WHERE Formatted_Date IS NOT NULL AND Formatted_Date <= process_date
),
r AS (
  SELECT stock, lag, row_number() OVER (PARTITION BY stock ORDER BY lag) AS k, count(*) OVER (PARTITION BY stock) AS n FROM l
)
SELECT stock,
       max(lag) FILTER (WHERE k = CAST(ceil(0.5 * n) AS BIGINT)) AS p50,
       max(lag) FILTER (WHERE k = CAST(ceil(0.9 * n) AS BIGINT)) AS p90,
       CAST(max(n) AS BIGINT) AS n
FROM r GROUP BY stock
