-- Per watched ticker: completed days, missed days, longest and current run of missed days over the logged range.
WITH b AS (SELECT min(extract_date) AS lo, max(extract_date) AS hi FROM fetch_log),
listed AS (SELECT DISTINCT stock FROM watchlist),
done AS (
  SELECT DISTINCT stock, extract_date FROM fetch_log
  WHERE status IN ('ok', 'empty') AND stock IN (SELECT stock FROM listed)
),
gaps AS (
  SELECT stock, extract_date,
         extract_date - coalesce(lag(extract_date) OVER (PARTITION BY stock ORDER BY extract_date), (SELECT lo FROM b) - 1) - 1 AS gap_before
  FROM done
),
per AS (SELECT stock, count(*) AS n, max(gap_before) AS inner_gap, max(extract_date) AS last_completed FROM gaps GROUP BY stock)
SELECT l.stock,
       CAST(coalesce(n, 0) AS BIGINT) AS completed_days,
       CAST((b.hi - b.lo + 1) - coalesce(n, 0) AS BIGINT) AS missing_days,
       CAST(greatest(coalesce(inner_gap, b.hi - b.lo + 1), coalesce(b.hi - last_completed, b.hi - b.lo + 1)) AS INTEGER) AS longest_gap,
       CAST(coalesce(b.hi - last_completed, b.hi - b.lo + 1) AS INTEGER) AS current_gap,
       last_completed
FROM listed l CROSS JOIN b LEFT JOIN per USING (stock)
