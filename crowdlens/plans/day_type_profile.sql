-- Mean popularity per place and hour by day type, holidays first.
WITH {mart}
SELECT place_id,
       CASE WHEN m.base_date IN (SELECT base_date FROM holidays) THEN 'holiday'
            WHEN dayofweek(m.base_date) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
       base_hour, avg(popularity_index) AS avg_index, avg(population_nearby) AS avg_population, count(*) AS rows
FROM mart m GROUP BY ALL
