-- Processed rows dated after their process day.
SELECT *, CAST(Formatted_Date - process_date AS INTEGER) AS days_ahead
FROM processed_headlines WHERE Formatted_Date > process_date
