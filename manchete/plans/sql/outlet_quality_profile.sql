-- Per outlet: rows, tickers and the shares of https links, undated rows and blank titles.
SELECT media, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT stock) AS BIGINT) AS tickers,
       count(*) FILTER (WHERE starts_with(link, 'https://')) / count(*) AS https_share,
       count(*) FILTER (WHERE Formatted_Date IS NULL) / count(*) AS undated_share,
       count(*) FILTER (WHERE title = '') / count(*) AS blank_title_share
FROM processed_headlines WHERE media <> '' GROUP BY media
