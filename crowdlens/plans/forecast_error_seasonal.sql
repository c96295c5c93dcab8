-- MAE and RMSE of the seasonal mean forecast per place and overall.
WITH {mart}, cut AS (SELECT max(base_date) - INTERVAL 6 DAY AS cutoff FROM fact_population_hourly), train AS (SELECT m.* FROM mart m, cut WHERE m.base_date < cut.cutoff)
, means AS (SELECT place_id, dayofweek(base_date) AS dow, base_hour, avg(population_nearby) AS predicted_population
            FROM train GROUP BY ALL)
, peaks AS (SELECT place_id, max(population_nearby) AS peak FROM train GROUP BY ALL)
, days AS (SELECT d::DATE AS base_date, dayofweek(d::DATE) AS dow
           FROM cut, generate_series(cut.cutoff, cut.cutoff + INTERVAL 6 DAY, INTERVAL 1 DAY) t(d))
, fc AS (SELECT means.place_id, days.base_date, means.base_hour, means.predicted_population,
                means.predicted_population / NULLIF(CAST(peaks.peak AS DOUBLE), 0) * 100 AS predicted_index
         FROM means JOIN days USING (dow) JOIN peaks USING (place_id))
, pairs AS (SELECT m.place_id, fc.predicted_population - m.population_nearby AS err
            FROM mart m JOIN fc USING (place_id, base_date, base_hour))
SELECT place_id, count(*) AS pairs, avg(abs(err)) AS mae, sqrt(avg(err * err)) AS rmse FROM pairs GROUP BY place_id
UNION ALL
SELECT '*', count(*), avg(abs(err)), sqrt(avg(err * err)) FROM pairs
