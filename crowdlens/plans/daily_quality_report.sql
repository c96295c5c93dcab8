-- Daily scorecard per source: failures, silent targets, longest polling gap.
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
), d AS (SELECT *, CAST(collected_at AT TIME ZONE 'UTC' AS DATE) AS collected_date FROM c),
per_name AS (
  SELECT source, collected_date, name, count(*) AS n, count(*) FILTER (WHERE NOT ok) AS f, bool_or(ok) AS any_ok
  FROM d GROUP BY ALL
), polls AS (SELECT DISTINCT source, collected_date, name, collected_at FROM d),
l AS (SELECT source, collected_date,
             (epoch_us(collected_at) - epoch_us(lag(collected_at) OVER (PARTITION BY source, collected_date, name ORDER BY collected_at))) / 60000000.0 AS gap
      FROM polls),
g AS (SELECT source, collected_date, max(gap) AS max_gap_minutes FROM l GROUP BY ALL)
SELECT p.source, p.collected_date, sum(n)::BIGINT AS responses, sum(f)::BIGINT AS failures,
       sum(f) / sum(n) AS failure_rate, count(*) AS targets_polled,
       count(*) FILTER (WHERE NOT any_ok) AS targets_without_success, any_value(g.max_gap_minutes) AS max_gap_minutes
FROM per_name p LEFT JOIN g USING (source, collected_date)
GROUP BY p.source, p.collected_date
