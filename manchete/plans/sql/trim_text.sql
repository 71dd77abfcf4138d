-- Landed hits with spaces trimmed from both ends of the six text columns.
SELECT run_id, hit_rank, stock, extract_date, trim(title, ' ') AS title, trim(date, ' ') AS date, trim(link, ' ') AS link, trim(img, ' ') AS img, trim(media, ' ') AS media, trim(reporter, ' ') AS reporter, landed_at FROM raw_hits
