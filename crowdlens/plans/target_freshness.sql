-- Latest attempt and success per target as of the latest collection time.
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
), a AS (SELECT max(collected_at) AS as_of FROM responses),
last AS (SELECT source, name, max(collected_at) AS last_attempt_at,
                max(collected_at) FILTER (WHERE ok) AS last_success_at
         FROM c, a WHERE collected_at <= a.as_of GROUP BY ALL)
SELECT t.source, t.name, last.last_attempt_at, last.last_success_at,
       (epoch_us(a.as_of) - epoch_us(last.last_success_at)) / 60000000.0 AS minutes_since_success
FROM (SELECT DISTINCT source, name FROM targets) t CROSS JOIN a
LEFT JOIN last ON t.source = last.source AND t.name = last.name
