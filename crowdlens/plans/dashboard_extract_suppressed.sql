-- Dashboard extract with nearby population below 10 masked.
WITH {mart}, pts AS (
  SELECT place_id, place_name, plat, plng FROM (
    SELECT *, row_number() OVER (PARTITION BY place_id, place_name ORDER BY updated_at DESC) AS rn FROM p) WHERE rn = 1
), slice AS (
  SELECT m.base_date, m.base_hour, m.place_id, m.place_name, m.day_of_week, m.population_nearby, m.popularity_index,
         CASE WHEN m.popularity_index IS NULL THEN NULL WHEN m.popularity_index < 25 THEN 'low'
              WHEN m.popularity_index < 50 THEN 'medium' WHEN m.popularity_index < 75 THEN 'high' ELSE 'very_high' END AS band,
         pts.plat AS lat, pts.plng AS lng
  FROM mart m LEFT JOIN pts ON pts.place_id = m.place_id AND pts.place_name = m.place_name
)
SELECT base_date, base_hour, place_id, place_name, day_of_week,
       CASE WHEN population_nearby < 10 THEN NULL ELSE population_nearby END AS population_nearby,
       CASE WHEN population_nearby < 10 THEN NULL ELSE popularity_index END AS popularity_index,
       CASE WHEN population_nearby < 10 THEN NULL ELSE band END AS band, lat, lng,
       COALESCE(population_nearby < 10, FALSE) AS masked
FROM slice
