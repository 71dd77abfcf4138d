-- The ten outlets with the most landed hits (names trimmed of spaces, case kept), counted exactly.
WITH m AS (SELECT trim(media, ' ') AS media FROM raw_hits),
c AS (SELECT media, CAST(count(*) AS DOUBLE) AS est_rows FROM m WHERE media IS NOT NULL AND media <> '' GROUP BY media)
SELECT media, est_rows FROM c ORDER BY est_rows DESC, media ASC LIMIT 10
