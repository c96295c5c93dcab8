-- Station boardings and alightings within 500 m of each place per hour.
WITH {places}, latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY updated_at DESC) AS rn FROM p) WHERE rn = 1
    AND plng IS NOT NULL AND plat IS NOT NULL AND NOT isnan(plng) AND NOT isnan(plat)
    AND plat BETWEEN -90 AND 90 AND plng BETWEEN -180 AND 180
)
, rides AS (SELECT DISTINCT * FROM ridership)
, near AS (SELECT l.place_id, r.station_id, r.base_date, CAST(r.base_hour AS BIGINT) AS base_hour,
                  CASE WHEN r.boardings >= 0 THEN r.boardings END AS b, CASE WHEN r.alightings >= 0 THEN r.alightings END AS a
           FROM latest l JOIN rides r ON r.lat IS NOT NULL AND r.lng IS NOT NULL AND NOT isnan(r.lat) AND NOT isnan(r.lng)
             AND 2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin(radians(r.lat - l.plat) / 2), 2) + cos(radians(l.plat)) * cos(radians(r.lat)) * pow(sin(radians(r.lng - l.plng) / 2), 2)))) <= 500)
SELECT place_id, base_date, base_hour, count(DISTINCT station_id) AS stations,
       CAST(sum(b) AS BIGINT) AS boardings, CAST(sum(a) AS BIGINT) AS alightings
FROM near GROUP BY ALL
