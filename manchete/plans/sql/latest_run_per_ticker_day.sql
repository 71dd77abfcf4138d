-- The standing run of each ticker-day with what it landed and replaced.
WITH standing AS (
  SELECT stock, extract_date, run_id, status, hits_reported FROM (
    SELECT *, row_number() OVER (PARTITION BY stock, extract_date ORDER BY started_at DESC, run_id DESC) AS rn
    FROM fetch_log WHERE status IN ('ok', 'empty')
  ) WHERE rn = 1
),
landed AS (SELECT run_id, count(DISTINCT hit_rank) AS n FROM raw_hits GROUP BY run_id),
totals AS (SELECT stock, extract_date, count(*) AS n_runs FROM fetch_log GROUP BY stock, extract_date)
SELECT s.stock, s.extract_date, s.run_id, s.status, s.hits_reported,
       CAST(coalesce(l.n, 0) AS BIGINT) AS landed_rows, CAST(t.n_runs - 1 AS BIGINT) AS superseded_runs
FROM standing s JOIN totals t USING (stock, extract_date) LEFT JOIN landed l USING (run_id)
