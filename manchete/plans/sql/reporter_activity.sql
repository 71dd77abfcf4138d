-- Per byline: rows, distinct articles and tickers, first and last date.
SELECT reporter, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT link) FILTER (WHERE link <> '') AS BIGINT) AS articles,
       CAST(count(DISTINCT stock) AS BIGINT) AS tickers,
       min(Formatted_Date) AS first_date, max(Formatted_Date) AS last_date
FROM processed_headlines WHERE reporter <> '' GROUP BY reporter
