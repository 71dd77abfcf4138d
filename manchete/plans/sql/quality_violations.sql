-- Every rule violation of the processed history, with the whole row.
SELECT 'R1' AS rule_id, 'title' AS column_name, CAST(NULL AS VARCHAR) AS value, title, link, img, media, reporter, stock, Formatted_Date, process_date FROM processed_headlines WHERE title IS NULL
UNION ALL
SELECT 'R2' AS rule_id, 'Formatted_Date' AS column_name, CAST(NULL AS VARCHAR) AS value, title, link, img, media, reporter, stock, Formatted_Date, process_date FROM processed_headlines WHERE Formatted_Date IS NULL
UNION ALL
SELECT 'R3' AS rule_id, 'link' AS column_name, CAST(NULL AS VARCHAR) AS value, title, link, img, media, reporter, stock, Formatted_Date, process_date FROM processed_headlines WHERE link IS NULL
UNION ALL
SELECT 'R4' AS rule_id, 'media' AS column_name, CAST(NULL AS VARCHAR) AS value, title, link, img, media, reporter, stock, Formatted_Date, process_date FROM processed_headlines WHERE media IS NULL
UNION ALL
SELECT 'R5' AS rule_id, 'stock' AS column_name, CAST(NULL AS VARCHAR) AS value, title, link, img, media, reporter, stock, Formatted_Date, process_date FROM processed_headlines WHERE stock IS NULL
UNION ALL
SELECT 'R6' AS rule_id, 'link' AS column_name, link AS value, title, link, img, media, reporter, stock, Formatted_Date, process_date FROM processed_headlines WHERE (link IS NOT NULL AND NOT contains(link, 'https://'))
UNION ALL
SELECT 'R7' AS rule_id, 'img' AS column_name, img AS value, title, link, img, media, reporter, stock, Formatted_Date, process_date FROM processed_headlines WHERE (img IS NOT NULL AND NOT ((CASE WHEN suffix(img, chr(13) || chr(10)) THEN left(img, length(img) - 2) WHEN right(img, 1) IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)) THEN left(img, length(img) - 1) ELSE img END) = '' OR (starts_with((CASE WHEN suffix(img, chr(13) || chr(10)) THEN left(img, length(img) - 2) WHEN right(img, 1) IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)) THEN left(img, length(img) - 1) ELSE img END), 'https://') AND NOT regexp_matches((CASE WHEN suffix(img, chr(13) || chr(10)) THEN left(img, length(img) - 2) WHEN right(img, 1) IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)) THEN left(img, length(img) - 1) ELSE img END), '[\n\r\x{85}\x{2028}\x{2029}]'))))
UNION ALL
SELECT 'R8' AS rule_id, 'title' AS column_name, title AS value, title, link, img, media, reporter, stock, Formatted_Date, process_date FROM processed_headlines WHERE (title IS NOT NULL AND NOT (length((CASE WHEN suffix(title, chr(13) || chr(10)) THEN left(title, length(title) - 2) WHEN right(title, 1) IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)) THEN left(title, length(title) - 1) ELSE title END)) >= 1 AND NOT regexp_matches((CASE WHEN suffix(title, chr(13) || chr(10)) THEN left(title, length(title) - 2) WHEN right(title, 1) IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)) THEN left(title, length(title) - 1) ELSE title END), '[\n\r\x{85}\x{2028}\x{2029}]')))
UNION ALL
SELECT 'R9' AS rule_id, 'Formatted_Date' AS column_name, strftime(Formatted_Date, '%Y-%m-%d') AS value, title, link, img, media, reporter, stock, Formatted_Date, process_date FROM processed_headlines WHERE (Formatted_Date IS NOT NULL AND NOT regexp_matches(strftime(Formatted_Date, '%Y-%m-%d'), '\d{4}-\d{1,2}-\d{1,2}'))
