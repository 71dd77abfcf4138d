-- Landed titles that are blank, multi-line, oddly padded or long after trimming.
WITH t AS (
  SELECT DISTINCT run_id, hit_rank, stock, extract_date, trim(title, ' ') AS t
  FROM raw_hits WHERE title IS NOT NULL AND title <> ''
), f AS (
  SELECT run_id, hit_rank, stock, extract_date, t = '' AS blank,
         regexp_matches(t, '[\n\r]') AS line_break,
         regexp_matches(t, '[\t\x{A0}]') AS odd_space,
         length(t) > 300 AS too_long, CAST(length(t) AS INTEGER) AS length
  FROM t
)
SELECT * FROM f WHERE blank OR line_break OR odd_space OR too_long
