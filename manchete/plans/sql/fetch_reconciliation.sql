-- Completed ok runs whose landed rows differ from the reported hits.
WITH landed AS (SELECT run_id, count(DISTINCT hit_rank) AS n FROM raw_hits GROUP BY run_id)
SELECT f.run_id, f.stock, f.extract_date, f.hits_reported, CAST(coalesce(l.n, 0) AS BIGINT) AS landed_rows
FROM fetch_log f LEFT JOIN landed l USING (run_id)
WHERE f.status = 'ok' AND coalesce(l.n, 0) <> f.hits_reported
