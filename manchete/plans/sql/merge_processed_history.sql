-- Article table keyed by (stock, link): first and last process day, days seen, and the greatest title of the last day.
WITH r AS (SELECT * FROM processed_headlines WHERE link <> ''),
g AS (
  SELECT stock, link, min(process_date) AS first_seen, max(process_date) AS last_seen,
         count(DISTINCT process_date) AS days_seen
  FROM r GROUP BY stock, link
),
t AS (SELECT stock, link, process_date, max(title) AS title FROM r GROUP BY stock, link, process_date)
SELECT g.stock, g.link, g.first_seen, g.last_seen, CAST(g.days_seen AS BIGINT) AS days_seen, t.title
FROM g JOIN t ON t.stock = g.stock AND t.link = g.link AND t.process_date = g.last_seen
