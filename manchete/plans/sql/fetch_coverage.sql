-- Per day of the log's range: listed tickers with hits, empty and missing.
WITH standing AS (
  SELECT stock, extract_date, run_id, status, hits_reported FROM (
    SELECT *, row_number() OVER (PARTITION BY stock, extract_date ORDER BY started_at DESC, run_id DESC) AS rn
    FROM fetch_log WHERE status IN ('ok', 'empty')
  ) WHERE rn = 1
), listed AS (SELECT DISTINCT stock FROM watchlist),
days AS (SELECT CAST(unnest(generate_series(min(extract_date), max(extract_date), INTERVAL 1 DAY)) AS DATE) AS extract_date FROM fetch_log),
n AS (SELECT count(*) AS listed FROM listed),
st AS (
  SELECT extract_date, count(*) FILTER (WHERE status = 'ok') AS with_hits, count(*) FILTER (WHERE status = 'empty') AS empty
  FROM standing JOIN listed USING (stock) GROUP BY extract_date
)
SELECT d.extract_date, CAST(n.listed AS BIGINT) AS listed,
       CAST(coalesce(with_hits, 0) AS BIGINT) AS with_hits, CAST(coalesce(empty, 0) AS BIGINT) AS empty,
       CAST(n.listed - coalesce(with_hits, 0) - coalesce(empty, 0) AS BIGINT) AS missing
FROM days d CROSS JOIN n LEFT JOIN st USING (extract_date)
