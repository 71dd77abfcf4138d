-- Per process day, whether all nine rules pass and which ones fail.
SELECT process_date, len(failed) = 0 AS passed, failed AS failed_rules
FROM (
  SELECT process_date, list_filter([CASE WHEN count(*) FILTER (WHERE title IS NULL) > 0 THEN 'R1' END, CASE WHEN count(*) FILTER (WHERE Formatted_Date IS NULL) > 0 THEN 'R2' END, CASE WHEN count(*) FILTER (WHERE link IS NULL) > 0 THEN 'R3' END, CASE WHEN count(*) FILTER (WHERE media IS NULL) > 0 THEN 'R4' END, CASE WHEN count(*) FILTER (WHERE stock IS NULL) > 0 THEN 'R5' END, CASE WHEN count(*) FILTER (WHERE (link IS NOT NULL AND NOT contains(link, 'https://'))) > 0 THEN 'R6' END, CASE WHEN count(*) FILTER (WHERE (img IS NOT NULL AND NOT ((CASE WHEN suffix(img, chr(13) || chr(10)) THEN left(img, length(img) - 2) WHEN right(img, 1) IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)) THEN left(img, length(img) - 1) ELSE img END) = '' OR (starts_with((CASE WHEN suffix(img, chr(13) || chr(10)) THEN left(img, length(img) - 2) WHEN right(img, 1) IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)) THEN left(img, length(img) - 1) ELSE img END), 'https://') AND NOT regexp_matches((CASE WHEN suffix(img, chr(13) || chr(10)) THEN left(img, length(img) - 2) WHEN right(img, 1) IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)) THEN left(img, length(img) - 1) ELSE img END), '[\n\r\x{85}\x{2028}\x{2029}]'))))) > 0 THEN 'R7' END, CASE WHEN count(*) FILTER (WHERE (title IS NOT NULL AND NOT (length((CASE WHEN suffix(title, chr(13) || chr(10)) THEN left(title, length(title) - 2) WHEN right(title, 1) IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)) THEN left(title, length(title) - 1) ELSE title END)) >= 1 AND NOT regexp_matches((CASE WHEN suffix(title, chr(13) || chr(10)) THEN left(title, length(title) - 2) WHEN right(title, 1) IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)) THEN left(title, length(title) - 1) ELSE title END), '[\n\r\x{85}\x{2028}\x{2029}]')))) > 0 THEN 'R8' END, CASE WHEN count(*) FILTER (WHERE (Formatted_Date IS NOT NULL AND NOT regexp_matches(strftime(Formatted_Date, '%Y-%m-%d'), '\d{4}-\d{1,2}-\d{1,2}'))) > 0 THEN 'R9' END], lambda x: x IS NOT NULL) AS failed
  FROM processed_headlines GROUP BY process_date
)
