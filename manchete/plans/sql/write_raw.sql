-- Each ticker-day's standing landing, each hit once.
WITH standing AS (
  SELECT stock, extract_date, run_id, status, hits_reported FROM (
    SELECT *, row_number() OVER (PARTITION BY stock, extract_date ORDER BY started_at DESC, run_id DESC) AS rn
    FROM fetch_log WHERE status IN ('ok', 'empty')
  ) WHERE rn = 1
)
SELECT DISTINCT * FROM raw_hits WHERE run_id IN (SELECT run_id FROM standing)
