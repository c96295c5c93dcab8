-- People counted at usable points: the total, else the maximum, else none.
f AS (
  SELECT geom.lng AS flng, geom.lat AS flat, base_date, base_hour, COALESCE(population_total, max_population, 0) AS pop
  FROM fact_population_hourly
  WHERE geom.lng BETWEEN -180 AND 180 AND geom.lat BETWEEN -90 AND 90
)
