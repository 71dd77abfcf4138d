-- The latest process day's snapshot.
SELECT * FROM processed_headlines WHERE process_date = (SELECT max(process_date) FROM processed_headlines)
