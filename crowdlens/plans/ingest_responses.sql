-- One report row per run: successes per source in collection order, errors, status.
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
SELECT run_id, min(collected_at) AS collected_at,
       coalesce(list(name ORDER BY collected_at, name) FILTER (WHERE ok AND source = 'google_places'), []) AS google_places,
       coalesce(list(name ORDER BY collected_at, name) FILTER (WHERE ok AND source = 'seoul_population'), []) AS seoul_population,
       coalesce(list({'source': source, 'name': name, 'error': error_text} ORDER BY collected_at, name, source, error_text)
                FILTER (WHERE NOT ok), []) AS errors,
       CAST(CASE WHEN count(*) FILTER (WHERE NOT ok) > 0 THEN 207 ELSE 200 END AS INTEGER) AS status_code
FROM c GROUP BY run_id
