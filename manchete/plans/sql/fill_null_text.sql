-- Landed hits with NULL text replaced by ''.
SELECT run_id, hit_rank, stock, extract_date, coalesce(title, '') AS title, coalesce(date, '') AS date, coalesce(link, '') AS link, coalesce(img, '') AS img, coalesce(media, '') AS media, coalesce(reporter, '') AS reporter, landed_at FROM raw_hits
