-- The latest extract day's landed hits of watched tickers.
SELECT * FROM raw_hits
WHERE extract_date = (SELECT max(extract_date) FROM raw_hits)
  AND stock IN (SELECT stock FROM watchlist)
