-- The processed history, unchanged.
SELECT * FROM processed_headlines
