-- Each area's population shared out over the places in range by their reviews.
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
, u AS (
  SELECT area_id, base_date, base_hour, geom.lng AS lng, geom.lat AS lat, COALESCE(population_total, max_population, 0) AS pop
  FROM conformed
  WHERE geom.lng BETWEEN -180 AND 180 AND geom.lat BETWEEN -90 AND 90 AND NOT isnan(geom.lng) AND NOT isnan(geom.lat)
), latest AS (
  SELECT place_id, any_value(CASE WHEN geom IS NOT NULL THEN geom.lng ELSE lng END) AS lng,
         any_value(CASE WHEN geom IS NOT NULL THEN geom.lat ELSE lat END) AS lat,
         any_value(1 + greatest(coalesce(user_rating_count, 0), 0)) AS weight
  FROM (SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY updated_at DESC) AS rn FROM dim_place) WHERE rn = 1
  GROUP BY place_id
), p AS (
  SELECT * FROM latest WHERE lng BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AND NOT isnan(lng) AND NOT isnan(lat)
)
, pairs AS (
  SELECT u.*, p.place_id, p.weight FROM u JOIN p
    ON 2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin(radians(u.lat - p.lat) / 2), 2) + cos(radians(p.lat)) * cos(radians(u.lat)) * pow(sin(radians(u.lng - p.lng) / 2), 2)))) <= 500
), shares AS (
  SELECT area_id, place_id, base_date, base_hour, pop,
         weight / sum(weight) OVER (PARTITION BY area_id, base_date, base_hour) AS share
  FROM pairs
)
SELECT area_id, place_id, base_date, base_hour, share, pop * share AS attributed_population,
       sum(pop * share) OVER (PARTITION BY place_id, base_date, base_hour) AS place_population
FROM shares
