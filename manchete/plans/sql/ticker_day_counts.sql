-- Hits and blank titles of each listed ticker's standing run per day.
WITH standing AS (
  SELECT stock, extract_date, run_id, status, hits_reported FROM (
    SELECT *, row_number() OVER (PARTITION BY stock, extract_date ORDER BY started_at DESC, run_id DESC) AS rn
    FROM fetch_log WHERE status IN ('ok', 'empty')
  ) WHERE rn = 1
), listed AS (SELECT DISTINCT stock FROM watchlist),
hits AS (SELECT DISTINCT run_id, hit_rank, title FROM raw_hits),
per_run AS (SELECT run_id, count(*) AS hits, count(*) FILTER (WHERE title IS NULL OR title = '') AS blank FROM hits GROUP BY run_id)
SELECT s.stock, s.extract_date, s.run_id, CAST(coalesce(p.hits, 0) AS BIGINT) AS hits,
       CAST(coalesce(p.blank, 0) AS BIGINT) AS blank_titles
FROM standing s JOIN listed USING (stock) LEFT JOIN per_run p USING (run_id)
