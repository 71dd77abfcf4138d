-- Regex rules R6-R8 on raw landed values.
SELECT rule_id, column_name, element_count, missing_count, unexpected_count, success FROM (
SELECT 'R6' AS rule_id, 'regex' AS rule_type, 'link' AS column_name, CAST(count(*) AS BIGINT) AS element_count, CAST(count(*) FILTER (WHERE link IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE (link IS NOT NULL AND NOT contains(link, 'https://'))) AS BIGINT) AS unexpected_count, count(*) FILTER (WHERE (link IS NOT NULL AND NOT contains(link, 'https://'))) = 0 AS success FROM raw_hits
UNION ALL
SELECT 'R7' AS rule_id, 'regex' AS rule_type, 'img' AS column_name, CAST(count(*) AS BIGINT) AS element_count, CAST(count(*) FILTER (WHERE img IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE (img IS NOT NULL AND NOT ((CASE WHEN suffix(img, chr(13) || chr(10)) THEN left(img, length(img) - 2) WHEN right(img, 1) IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)) THEN left(img, length(img) - 1) ELSE img END) = '' OR (starts_with((CASE WHEN suffix(img, chr(13) || chr(10)) THEN left(img, length(img) - 2) WHEN right(img, 1) IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)) THEN left(img, length(img) - 1) ELSE img END), 'https://') AND NOT regexp_matches((CASE WHEN suffix(img, chr(13) || chr(10)) THEN left(img, length(img) - 2) WHEN right(img, 1) IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)) THEN left(img, length(img) - 1) ELSE img END), '[\n\r\x{85}\x{2028}\x{2029}]'))))) AS BIGINT) AS unexpected_count, count(*) FILTER (WHERE (img IS NOT NULL AND NOT ((CASE WHEN suffix(img, chr(13) || chr(10)) THEN left(img, length(img) - 2) WHEN right(img, 1) IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)) THEN left(img, length(img) - 1) ELSE img END) = '' OR (starts_with((CASE WHEN suffix(img, chr(13) || chr(10)) THEN left(img, length(img) - 2) WHEN right(img, 1) IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)) THEN left(img, length(img) - 1) ELSE img END), 'https://') AND NOT regexp_matches((CASE WHEN suffix(img, chr(13) || chr(10)) THEN left(img, length(img) - 2) WHEN right(img, 1) IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)) THEN left(img, length(img) - 1) ELSE img END), '[\n\r\x{85}\x{2028}\x{2029}]'))))) = 0 AS success FROM raw_hits
UNION ALL
SELECT 'R8' AS rule_id, 'regex' AS rule_type, 'title' AS column_name, CAST(count(*) AS BIGINT) AS element_count, CAST(count(*) FILTER (WHERE title IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE (title IS NOT NULL AND NOT (length((CASE WHEN suffix(title, chr(13) || chr(10)) THEN left(title, length(title) - 2) WHEN right(title, 1) IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)) THEN left(title, length(title) - 1) ELSE title END)) >= 1 AND NOT regexp_matches((CASE WHEN suffix(title, chr(13) || chr(10)) THEN left(title, length(title) - 2) WHEN right(title, 1) IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)) THEN left(title, length(title) - 1) ELSE title END), '[\n\r\x{85}\x{2028}\x{2029}]')))) AS BIGINT) AS unexpected_count, count(*) FILTER (WHERE (title IS NOT NULL AND NOT (length((CASE WHEN suffix(title, chr(13) || chr(10)) THEN left(title, length(title) - 2) WHEN right(title, 1) IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)) THEN left(title, length(title) - 1) ELSE title END)) >= 1 AND NOT regexp_matches((CASE WHEN suffix(title, chr(13) || chr(10)) THEN left(title, length(title) - 2) WHEN right(title, 1) IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)) THEN left(title, length(title) - 1) ELSE title END), '[\n\r\x{85}\x{2028}\x{2029}]')))) = 0 AS success FROM raw_hits
)
