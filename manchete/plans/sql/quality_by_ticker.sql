-- Rule failures per process day and ticker.
SELECT process_date, stock, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE Formatted_Date IS NULL) AS BIGINT) AS undated,
       CAST(count(*) FILTER (WHERE (link IS NOT NULL AND NOT contains(link, 'https://'))) AS BIGINT) AS bad_link,
       CAST(count(*) FILTER (WHERE (img IS NOT NULL AND NOT ((CASE WHEN suffix(img, chr(13) || chr(10)) THEN left(img, length(img) - 2) WHEN right(img, 1) IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)) THEN left(img, length(img) - 1) ELSE img END) = '' OR (starts_with((CASE WHEN suffix(img, chr(13) || chr(10)) THEN left(img, length(img) - 2) WHEN right(img, 1) IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)) THEN left(img, length(img) - 1) ELSE img END), 'https://') AND NOT regexp_matches((CASE WHEN suffix(img, chr(13) || chr(10)) THEN left(img, length(img) - 2) WHEN right(img, 1) IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)) THEN left(img, length(img) - 1) ELSE img END), '[\n\r\x{85}\x{2028}\x{2029}]'))))) AS BIGINT) AS bad_img,
       CAST(count(*) FILTER (WHERE (title IS NOT NULL AND NOT (length((CASE WHEN suffix(title, chr(13) || chr(10)) THEN left(title, length(title) - 2) WHEN right(title, 1) IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)) THEN left(title, length(title) - 1) ELSE title END)) >= 1 AND NOT regexp_matches((CASE WHEN suffix(title, chr(13) || chr(10)) THEN left(title, length(title) - 2) WHEN right(title, 1) IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)) THEN left(title, length(title) - 1) ELSE title END), '[\n\r\x{85}\x{2028}\x{2029}]')))) AS BIGINT) AS bad_title
FROM processed_headlines GROUP BY process_date, stock
