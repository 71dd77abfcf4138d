-- Listed tickers still to fetch on the latest logged day, with their attempts.
WITH standing AS (
  SELECT stock, extract_date, run_id, status, hits_reported FROM (
    SELECT *, row_number() OVER (PARTITION BY stock, extract_date ORDER BY started_at DESC, run_id DESC) AS rn
    FROM fetch_log WHERE status IN ('ok', 'empty')
  ) WHERE rn = 1
), listed AS (SELECT DISTINCT stock FROM watchlist), day AS (SELECT max(extract_date) AS d FROM fetch_log),
todo AS (SELECT stock FROM listed WHERE stock NOT IN (SELECT stock FROM standing, day WHERE extract_date = d)),
tried AS (
  SELECT stock, count(*) AS attempts, arg_max(status, (started_at, run_id)) AS last_status
  FROM fetch_log, day WHERE extract_date = d GROUP BY stock
)
SELECT t.stock, CAST(coalesce(attempts, 0) AS BIGINT) AS attempts, last_status
FROM todo t LEFT JOIN tried USING (stock)
