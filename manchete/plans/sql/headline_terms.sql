-- Rows per ticker and headline term (runs of three or more letters, lower-cased).
WITH w AS (
  SELECT stock, list_distinct(list_transform(
           list_filter(regexp_extract_all(title, '(\p{L}+)', 1), lambda x: length(x) >= 3),
           lambda x: lower(x))) AS terms
  FROM processed_headlines
)
SELECT stock, term, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT stock, unnest(terms) AS term FROM w)
GROUP BY stock, term
