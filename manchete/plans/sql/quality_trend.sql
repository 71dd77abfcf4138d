-- Per process day, the share of rows failing at least one rule.
SELECT process_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE coalesce(title IS NULL, false) OR coalesce(Formatted_Date IS NULL, false) OR coalesce(link IS NULL, false) OR coalesce(media IS NULL, false) OR coalesce(stock IS NULL, false) OR coalesce((link IS NOT NULL AND NOT contains(link, 'https://')), false) OR coalesce((img IS NOT NULL AND NOT ((CASE WHEN suffix(img, chr(13) || chr(10)) THEN left(img, length(img) - 2) WHEN right(img, 1) IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)) THEN left(img, length(img) - 1) ELSE img END) = '' OR (starts_with((CASE WHEN suffix(img, chr(13) || chr(10)) THEN left(img, length(img) - 2) WHEN right(img, 1) IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)) THEN left(img, length(img) - 1) ELSE img END), 'https://') AND NOT regexp_matches((CASE WHEN suffix(img, chr(13) || chr(10)) THEN left(img, length(img) - 2) WHEN right(img, 1) IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)) THEN left(img, length(img) - 1) ELSE img END), '[\n\r\x{85}\x{2028}\x{2029}]')))), false) OR coalesce((title IS NOT NULL AND NOT (length((CASE WHEN suffix(title, chr(13) || chr(10)) THEN left(title, length(title) - 2) WHEN right(title, 1) IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)) THEN left(title, length(title) - 1) ELSE title END)) >= 1 AND NOT regexp_matches((CASE WHEN suffix(title, chr(13) || chr(10)) THEN left(title, length(title) - 2) WHEN right(title, 1) IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)) THEN left(title, length(title) - 1) ELSE title END), '[\n\r\x{85}\x{2028}\x{2029}]'))), false) OR coalesce((Formatted_Date IS NOT NULL AND NOT regexp_matches(strftime(Formatted_Date, '%Y-%m-%d'), '\d{4}-\d{1,2}-\d{1,2}')), false)) AS BIGINT) AS failing_rows,
       count(*) FILTER (WHERE coalesce(title IS NULL, false) OR coalesce(Formatted_Date IS NULL, false) OR coalesce(link IS NULL, false) OR coalesce(media IS NULL, false) OR coalesce(stock IS NULL, false) OR coalesce((link IS NOT NULL AND NOT contains(link, 'https://')), false) OR coalesce((img IS NOT NULL AND NOT ((CASE WHEN suffix(img, chr(13) || chr(10)) THEN left(img, length(img) - 2) WHEN right(img, 1) IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)) THEN left(img, length(img) - 1) ELSE img END) = '' OR (starts_with((CASE WHEN suffix(img, chr(13) || chr(10)) THEN left(img, length(img) - 2) WHEN right(img, 1) IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)) THEN left(img, length(img) - 1) ELSE img END), 'https://') AND NOT regexp_matches((CASE WHEN suffix(img, chr(13) || chr(10)) THEN left(img, length(img) - 2) WHEN right(img, 1) IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)) THEN left(img, length(img) - 1) ELSE img END), '[\n\r\x{85}\x{2028}\x{2029}]')))), false) OR coalesce((title IS NOT NULL AND NOT (length((CASE WHEN suffix(title, chr(13) || chr(10)) THEN left(title, length(title) - 2) WHEN right(title, 1) IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)) THEN left(title, length(title) - 1) ELSE title END)) >= 1 AND NOT regexp_matches((CASE WHEN suffix(title, chr(13) || chr(10)) THEN left(title, length(title) - 2) WHEN right(title, 1) IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)) THEN left(title, length(title) - 1) ELSE title END), '[\n\r\x{85}\x{2028}\x{2029}]'))), false) OR coalesce((Formatted_Date IS NOT NULL AND NOT regexp_matches(strftime(Formatted_Date, '%Y-%m-%d'), '\d{4}-\d{1,2}-\d{1,2}')), false)) / count(*) AS fail_rate
FROM processed_headlines GROUP BY process_date
