-- Raw place-search rows: successful place responses with the string id of the first hit.
WITH r AS (SELECT DISTINCT * FROM responses),
c AS (
  SELECT *,
         COALESCE(http_status BETWEEN 100 AND 399 AND COALESCE(json_valid(body), FALSE)
                  AND (source <> 'google_places' OR CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'), FALSE) AS ok,
         CASE WHEN error IS NOT NULL THEN regexp_replace(error, 'https?://\S*', '<url>', 'g')
              WHEN http_status >= 400 THEN 'HTTP ' || CAST(http_status AS VARCHAR)
              WHEN NOT COALESCE(json_valid(body), FALSE) THEN 'invalid JSON'
              ELSE 'unexpected payload' END AS error_text
  FROM r
)
SELECT run_id, collected_at, name AS query,
       CASE WHEN json_type(json_extract(body, '$.places[0].id')) = 'VARCHAR'
            THEN json_extract_string(body, '$.places[0].id') END AS place_id,
       body AS raw_json, 'google_places_text_search' AS source,
       CAST(collected_at AT TIME ZONE 'UTC' AS DATE) AS collected_date
FROM c WHERE ok AND source = 'google_places'
