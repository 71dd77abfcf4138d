-- Landed hits whose title is neither NULL nor ''.
SELECT * FROM raw_hits WHERE title IS NOT NULL AND title <> ''
