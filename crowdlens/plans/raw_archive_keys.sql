-- Archive object keys of successful payloads, from the UTC collection time.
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
SELECT run_id, source, name, collected_at,
       'raw/source=' || source || '/date=' || strftime(collected_at AT TIME ZONE 'UTC', '%Y-%m-%d')
       || '/hour=' || strftime(collected_at AT TIME ZONE 'UTC', '%H') || '/'
       || replace(replace(name, '/', '_'), ' ', '_') || '-'
       || strftime(collected_at AT TIME ZONE 'UTC', '%Y%m%dT%H%M%SZ') || '.json' AS object_key
FROM c WHERE ok
