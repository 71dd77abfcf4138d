-- Pairs of tickers sharing links, with how many they share.
WITH o AS (SELECT DISTINCT link, stock FROM processed_headlines WHERE link <> '')
SELECT a.stock AS stock_a, b.stock AS stock_b, CAST(count(*) AS BIGINT) AS shared_links
FROM o a JOIN o b ON a.link = b.link AND a.stock < b.stock
GROUP BY a.stock, b.stock
