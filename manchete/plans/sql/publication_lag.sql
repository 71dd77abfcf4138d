-- Per ticker: age in days of headlines when processed.
WITH l AS (
  SELECT stock, CAST(process_date - Formatted_Date AS INTEGER) AS lag FROM processed_headlines
  WHERE Formatted_Date IS NOT NULL AND Formatted_Date <= process_date
)
SELECT stock, CAST(count(*) AS BIGINT) AS dated_rows, avg(lag) AS mean_lag, max(lag) AS max_lag,
       avg(CASE WHEN lag = 0 THEN 1.0 ELSE 0.0 END) AS same_day_share
FROM l GROUP BY stock
