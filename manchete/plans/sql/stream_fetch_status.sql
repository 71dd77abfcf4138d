-- Per ticker-day: the latest run and its status, the attempts, and whether any run completed.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY stock, extract_date ORDER BY started_at DESC, run_id DESC) AS rn,
         count(*) OVER (PARTITION BY stock, extract_date) AS attempts,
         bool_or(status IN ('ok', 'empty')) OVER (PARTITION BY stock, extract_date) AS completed
  FROM fetch_log
)
SELECT stock, extract_date, run_id AS current_run_id, status AS current_status,
       CAST(attempts AS BIGINT) AS attempts, completed
FROM ranked WHERE rn = 1
