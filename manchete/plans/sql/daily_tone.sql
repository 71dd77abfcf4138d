WITH titles AS (
    SELECT DISTINCT stock, Formatted_Date, title
    FROM processed_headlines
    WHERE title <> '' AND Formatted_Date IS NOT NULL
),
words AS (
    SELECT *, list_transform(regexp_extract_all(title, '\p{L}+'), lambda w: lower(w)) AS words
    FROM titles
),
leaning AS (
    SELECT stock, Formatted_Date,
        len(list_filter(words, lambda w: w IN ('alta', 'avançam', 'disparam', 'lucra', 'sobem')))
        - len(list_filter(words, lambda w: w IN ('caem', 'despencam', 'prejuízo', 'queda', 'recuam'))) AS lean
    FROM words
)
SELECT stock, Formatted_Date, count(*) AS headlines,
    count(*) FILTER (lean > 0) AS positive,
    count(*) FILTER (lean < 0) AS negative,
    (count(*) FILTER (lean > 0) - count(*) FILTER (lean < 0)) / count(*) AS tone
FROM leaning
GROUP BY stock, Formatted_Date
