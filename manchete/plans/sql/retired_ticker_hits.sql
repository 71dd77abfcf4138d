-- Fetch runs and landed hits of tickers missing from the watchlist.
WITH listed AS (SELECT DISTINCT stock FROM watchlist),
per_run AS (SELECT run_id, count(DISTINCT hit_rank) AS hits FROM raw_hits GROUP BY run_id)
SELECT f.stock, CAST(count(*) AS BIGINT) AS runs, CAST(coalesce(sum(p.hits), 0) AS BIGINT) AS hits,
       min(f.extract_date) AS first_day, max(f.extract_date) AS last_day
FROM fetch_log f LEFT JOIN per_run p USING (run_id)
WHERE f.stock NOT IN (SELECT stock FROM listed)
GROUP BY f.stock
