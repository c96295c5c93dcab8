-- Zero observations and threefold jumps per area and source.
WITH dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY area_id, source, base_date, base_hour
                                 ORDER BY loaded_at DESC, base_time DESC) AS rn
    FROM fact_population_hourly) WHERE rn = 1
)
, o AS (SELECT area_id, source, base_time, base_date, base_hour, COALESCE(population_total, max_population) AS value
        FROM dedup WHERE COALESCE(population_total, max_population) IS NOT NULL)
, l AS (SELECT *, lag(value) OVER (PARTITION BY area_id, source ORDER BY base_time) AS previous FROM o)
, c AS (SELECT *, CASE WHEN previous > 0 THEN CAST(value AS DOUBLE) / previous END AS change FROM l)
SELECT area_id, source, base_time, base_date, base_hour, value, previous, change,
       CASE WHEN value = 0 THEN 'zero' ELSE 'jump' END AS flag
FROM c WHERE value = 0 OR (previous > 0 AND (change >= 3.0 OR change <= 1.0 / 3.0))
