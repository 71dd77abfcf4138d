-- The whole landed hit table.
SELECT * FROM raw_hits
