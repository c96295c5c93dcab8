-- Distinct pairs of a place's point and a counted point at most 500 m apart, by brute force.
WITH {facts}, pairs AS (
  SELECT place_id, plng AS place_lng, plat AS place_lat, flng AS fact_lng, flat AS fact_lat,
         2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin(radians(flat - plat) / 2), 2)
         + cos(radians(plat)) * cos(radians(flat)) * pow(sin(radians(flng - plng) / 2), 2)))) AS distance_m
  FROM (SELECT DISTINCT place_id, plng, plat FROM pu), (SELECT DISTINCT flng, flat FROM f)
)
SELECT * FROM pairs WHERE distance_m <= 500
