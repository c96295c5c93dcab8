-- Fetch health per source and UTC hour, failures split by class.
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
), k AS (
  SELECT source, CAST(collected_at AT TIME ZONE 'UTC' AS DATE) AS collected_date,
         CAST(hour(collected_at AT TIME ZONE 'UTC') AS INTEGER) AS collected_hour,
         CASE WHEN http_status IS NULL THEN 'transport'
              WHEN http_status BETWEEN 400 AND 499 THEN 'client'
              WHEN http_status >= 500 THEN 'server'
              WHEN NOT ok THEN 'payload' ELSE 'ok' END AS cls
  FROM c
)
SELECT source, collected_date, collected_hour, count(*) AS total,
       count(*) FILTER (WHERE cls = 'ok') AS ok,
       count(*) FILTER (WHERE cls = 'client') AS client_errors,
       count(*) FILTER (WHERE cls = 'server') AS server_errors,
       count(*) FILTER (WHERE cls = 'transport') AS transport_errors,
       count(*) FILTER (WHERE cls = 'payload') AS payload_errors,
       count(*) - count(*) FILTER (WHERE cls = 'ok') AS failures,
       (count(*) - count(*) FILTER (WHERE cls = 'ok')) / count(*) AS failure_rate
FROM k GROUP BY ALL
