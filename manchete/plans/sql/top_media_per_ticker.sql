-- The three outlets with the most distinct articles per ticker.
WITH c AS (
  SELECT stock, media, count(DISTINCT link) AS articles FROM processed_headlines
  WHERE media <> '' AND link <> '' GROUP BY stock, media
), r AS (
  SELECT stock, CAST(row_number() OVER (PARTITION BY stock ORDER BY articles DESC, media COLLATE "binary" ASC) AS INTEGER) AS rank,
         media, CAST(articles AS BIGINT) AS articles FROM c
)
SELECT * FROM r WHERE rank <= 3
