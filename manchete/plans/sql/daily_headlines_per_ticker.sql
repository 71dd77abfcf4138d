-- Rows and distinct articles per ticker and publication date.
SELECT stock, Formatted_Date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT link) FILTER (WHERE link <> '') AS BIGINT) AS articles
FROM processed_headlines WHERE Formatted_Date IS NOT NULL GROUP BY stock, Formatted_Date
