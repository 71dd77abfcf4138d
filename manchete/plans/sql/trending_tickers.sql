-- Rows per ticker and process day against the previous calendar day.
WITH d AS (SELECT stock, process_date, count(*) AS rows FROM processed_headlines GROUP BY stock, process_date),
j AS (
  SELECT d.stock, d.process_date, CAST(d.rows AS BIGINT) AS rows, CAST(coalesce(p.rows, 0) AS BIGINT) AS prev_rows
  FROM d LEFT JOIN d p ON p.stock = d.stock AND p.process_date = d.process_date - 1
)
SELECT stock, process_date, rows, prev_rows, rows - prev_rows AS change,
       CAST(rank() OVER (PARTITION BY process_date ORDER BY rows - prev_rows DESC) AS INTEGER) AS day_rank
FROM j
