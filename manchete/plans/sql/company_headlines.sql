-- Distinct articles and contributing tickers per company and date.
WITH companies AS (SELECT stock, min(company) AS company FROM watchlist GROUP BY stock)
SELECT c.company, p.Formatted_Date,
       CAST(count(DISTINCT p.link) FILTER (WHERE p.link <> '') AS BIGINT) AS articles,
       CAST(count(DISTINCT p.stock) AS BIGINT) AS tickers
FROM processed_headlines p JOIN companies c USING (stock)
WHERE p.Formatted_Date IS NOT NULL GROUP BY c.company, p.Formatted_Date
