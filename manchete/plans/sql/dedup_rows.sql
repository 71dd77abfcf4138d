-- Distinct rows of the processed history.
SELECT DISTINCT * FROM processed_headlines
