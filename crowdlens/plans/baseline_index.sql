-- Each mart row against its place's hour-of-day average.
WITH {mart}
SELECT place_id, place_name, base_date, base_hour, population_nearby, baseline_avg,
       CAST(population_nearby AS DOUBLE) / NULLIF(baseline_avg, 0) * 100 AS baseline_index
FROM mart
