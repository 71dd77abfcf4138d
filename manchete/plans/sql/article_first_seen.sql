-- Per distinct landed link: first landing, first day, tickers and runs.
WITH l AS (SELECT trim(link, ' ') AS link, landed_at, extract_date, stock, run_id FROM raw_hits)
SELECT link, min(landed_at) AS first_landed, min(extract_date) AS first_extract,
       list_sort(list_distinct(list(stock))) AS tickers, CAST(count(DISTINCT run_id) AS BIGINT) AS runs
FROM l WHERE link IS NOT NULL AND link <> '' GROUP BY link
