-- Population per 500 m grid cell and hour around Seoul City Hall.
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
, u AS (SELECT *, COALESCE(population_total, max_population, 0) AS pop FROM conformed
        WHERE geom IS NOT NULL AND geom.lng IS NOT NULL AND geom.lat IS NOT NULL AND NOT isnan(geom.lng) AND NOT isnan(geom.lat)
          AND geom.lat BETWEEN -90 AND 90 AND geom.lng BETWEEN -180 AND 180)
SELECT CAST(floor(6371008.8 * radians(geom.lng - 126.978) * cos(radians(37.5665)) / 500.0) AS BIGINT) AS cell_x,
       CAST(floor(6371008.8 * radians(geom.lat - 37.5665) / 500.0) AS BIGINT) AS cell_y,
       base_date, base_hour, CAST(sum(pop) AS BIGINT) AS population, count(DISTINCT area_id) AS areas
FROM u GROUP BY ALL
