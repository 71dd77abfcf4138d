-- Connected components of links that share an exact title, named by their smallest link.
WITH RECURSIVE pairs AS (
  SELECT DISTINCT link, title FROM processed_headlines WHERE link <> '' AND title <> ''
),
edges AS (SELECT DISTINCT a.link AS src, b.link AS dst FROM pairs a JOIN pairs b USING (title)),
reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
)
SELECT src AS link, min(dst) AS story_id, CAST(count(DISTINCT dst) AS BIGINT) AS story_size
FROM reach GROUP BY src
