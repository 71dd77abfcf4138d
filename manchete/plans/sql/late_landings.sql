-- Hits landed more than one calendar day after their extract day.
SELECT DISTINCT run_id, hit_rank, stock, extract_date, landed_at,
       CAST(CAST(landed_at AS DATE) - extract_date AS INTEGER) AS lateness_days
FROM raw_hits WHERE CAST(landed_at AS DATE) - extract_date > 1
