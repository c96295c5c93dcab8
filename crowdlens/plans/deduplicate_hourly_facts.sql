-- Latest loaded row per area, source, date and hour.
WITH dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY area_id, source, base_date, base_hour
                                 ORDER BY loaded_at DESC, base_time DESC) AS rn
    FROM fact_population_hourly) WHERE rn = 1
)
SELECT * FROM dedup
