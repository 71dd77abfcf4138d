-- Each landed hit with the ticker its run searched for.
SELECT r.run_id, r.hit_rank, r.stock, f.stock AS search_ticker, f.stock = r.stock AS matches
FROM raw_hits r LEFT JOIN fetch_log f USING (run_id)
