-- Hits landed more than once by the same run.
SELECT run_id, hit_rank, any_value(stock) AS stock, any_value(extract_date) AS extract_date, CAST(count(*) AS BIGINT) AS copies
FROM raw_hits GROUP BY run_id, hit_rank HAVING count(*) > 1
