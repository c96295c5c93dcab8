-- Each hour against the place's busiest one, and against its mean at that time of day.
busiest AS (SELECT place_id, nullif(max(population_500m), 0)::DOUBLE AS peak FROM nearby GROUP BY place_id),
usual AS (SELECT place_id, base_hour, avg(population_500m) AS baseline_avg FROM nearby GROUP BY place_id, base_hour),
mart AS (
  SELECT nearby.* EXCLUDE (population_500m), population_500m AS population_nearby,
         population_500m / peak * 100 AS popularity_index, baseline_avg, dayname(base_date) AS day_of_week
  FROM nearby JOIN busiest USING (place_id) JOIN usual USING (place_id, base_hour)
)
