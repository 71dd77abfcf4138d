-- Fetch runs searched with other settings than pt / BR, with the hits they landed.
WITH landed AS (SELECT run_id, count(DISTINCT hit_rank) AS n FROM raw_hits GROUP BY run_id)
SELECT f.run_id, f.stock, f.extract_date, f.status, f.lang, f.region, CAST(coalesce(l.n, 0) AS BIGINT) AS landed_rows
FROM fetch_log f LEFT JOIN landed l USING (run_id)
WHERE f.lang <> 'pt' OR f.region <> 'BR'
