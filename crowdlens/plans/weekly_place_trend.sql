-- Footfall per place and week against the same hours of the week before.
WITH {nearby}
, hours AS (SELECT place_id, base_date, base_hour, avg(population_500m) AS footfall FROM nearby GROUP BY ALL)
SELECT a.place_id, CAST(date_trunc('week', a.base_date) AS DATE) AS week_start, count(*) AS hours,
       avg(a.footfall) AS avg_population, avg(b.footfall) AS previous_avg,
       avg(a.footfall) / nullif(avg(b.footfall), 0) - 1 AS change
FROM hours a JOIN hours b ON b.place_id = a.place_id AND b.base_date = a.base_date - 7 AND b.base_hour = a.base_hour
GROUP BY ALL
