-- Listed tickers with no completed run on the latest logged day.
WITH standing AS (
  SELECT stock, extract_date, run_id, status, hits_reported FROM (
    SELECT *, row_number() OVER (PARTITION BY stock, extract_date ORDER BY started_at DESC, run_id DESC) AS rn
    FROM fetch_log WHERE status IN ('ok', 'empty')
  ) WHERE rn = 1
), listed AS (SELECT DISTINCT stock FROM watchlist), day AS (SELECT max(extract_date) AS d FROM fetch_log)
SELECT stock FROM listed
WHERE stock NOT IN (SELECT stock FROM standing, day WHERE extract_date = d)
