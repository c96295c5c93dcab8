-- Population range behind each congestion label per area.
WITH dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY area_id, source, base_date, base_hour
                                 ORDER BY loaded_at DESC, base_time DESC) AS rn
    FROM fact_population_hourly) WHERE rn = 1
), conformed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY area_id, base_date, base_hour
        ORDER BY CASE source WHEN 'seoul_citydata_ppltn' THEN 1 WHEN 'telco_grid' THEN 2
                             WHEN 'sensor_counter' THEN 3 ELSE 4 END, source) AS rn
    FROM dedup) WHERE rn = 1
)
, l AS (SELECT area_id, regexp_replace(lower(trim(congestion_level)), ' +', '_', 'g') AS congestion_level,
               COALESCE(population_total, max_population, 0) AS population FROM conformed)
SELECT area_id, congestion_level, count(*) AS hours, min(population) AS min_population,
       avg(population) AS avg_population, max(population) AS max_population
FROM l WHERE congestion_level IS NOT NULL AND congestion_level <> '' GROUP BY ALL
