-- Distinct watched tickers with their company.
SELECT stock, min(company) AS company FROM watchlist GROUP BY stock
