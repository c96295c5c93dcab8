-- Every place and hour scored against the place's busiest hour; loaded_at is the run time.
WITH {mart}
SELECT place_id, place_name, base_date, base_hour, population_nearby, popularity_index, baseline_avg, day_of_week,
       'population_500m' AS source, false AS is_holiday, NULL::VARCHAR AS weather, NULL::VARCHAR AS event_name,
       now()::TIMESTAMP AS loaded_at
FROM mart
