-- All landed rows of each ticker's standing run on the latest logged day.
WITH standing AS (
  SELECT stock, extract_date, run_id, status, hits_reported FROM (
    SELECT *, row_number() OVER (PARTITION BY stock, extract_date ORDER BY started_at DESC, run_id DESC) AS rn
    FROM fetch_log WHERE status IN ('ok', 'empty')
  ) WHERE rn = 1
), day AS (SELECT max(extract_date) AS d FROM fetch_log)
SELECT r.* FROM raw_hits r
WHERE r.run_id IN (SELECT run_id FROM standing, day WHERE extract_date = d)
