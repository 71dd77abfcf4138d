-- The latest logged day's combined snapshot, missing tickers allowed.
WITH standing AS (
  SELECT stock, extract_date, run_id, status, hits_reported FROM (
    SELECT *, row_number() OVER (PARTITION BY stock, extract_date ORDER BY started_at DESC, run_id DESC) AS rn
    FROM fetch_log WHERE status IN ('ok', 'empty')
  ) WHERE rn = 1
),
listed AS (SELECT DISTINCT stock FROM watchlist),
combined AS (
  SELECT DISTINCT r.stock, r.extract_date, r.run_id, r.hit_rank, r.title, r.date, r.link, r.img, r.media, r.reporter
  FROM raw_hits r
  WHERE r.run_id IN (SELECT run_id FROM standing JOIN listed USING (stock) WHERE extract_date = (SELECT max(extract_date) FROM fetch_log))
)
SELECT * FROM combined
