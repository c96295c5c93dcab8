-- One source per area and hour by the default priority.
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
SELECT * FROM conformed
