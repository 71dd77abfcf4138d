-- Responses whose payload cannot be read as a JSON array, with the reason.
WITH r AS (SELECT DISTINCT * FROM search_responses),
f AS (
  SELECT response_id, stock, extract_date, http_status,
         CASE WHEN http_status <> 200 THEN 'http_error'
              WHEN payload IS NULL THEN 'null_payload'
              WHEN NOT json_valid(payload) THEN 'invalid_json'
              WHEN json_type(payload) <> 'ARRAY' THEN 'not_array' END AS reason
  FROM r
)
SELECT * FROM f WHERE reason IS NOT NULL
