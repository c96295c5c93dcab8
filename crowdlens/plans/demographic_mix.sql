-- Sex and age counts and shares per area and hour.
WITH dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY area_id, source, base_date, base_hour
                                 ORDER BY loaded_at DESC, base_time DESC) AS rn
    FROM fact_population_hourly) WHERE rn = 1
), conformed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY area_id, base_date, base_hour
        ORDER BY CASE source WHEN 'seoul_citydata_ppltn' THEN 1 WHEN 'telco_grid' THEN 2
                             WHEN 'sensor_counter' THEN 3 ELSE 4 END, source) AS rn
    FROM dedup) WHERE rn = 1
)
, t AS (SELECT *, COALESCE(male_count, 0) + COALESCE(female_count, 0) AS sex_total,
               COALESCE(age_10, 0) + COALESCE(age_20, 0) + COALESCE(age_30, 0) + COALESCE(age_40, 0)
               + COALESCE(age_50, 0) + COALESCE(age_60_plus, 0) AS age_total FROM conformed)
, u AS (
  SELECT area_id, base_date, base_hour, 'sex' AS dimension, 'male' AS group_name, male_count AS count, sex_total AS tot FROM t
  UNION ALL SELECT area_id, base_date, base_hour, 'sex', 'female', female_count, sex_total FROM t
  UNION ALL SELECT area_id, base_date, base_hour, 'age', '10', age_10, age_total FROM t
  UNION ALL SELECT area_id, base_date, base_hour, 'age', '20', age_20, age_total FROM t
  UNION ALL SELECT area_id, base_date, base_hour, 'age', '30', age_30, age_total FROM t
  UNION ALL SELECT area_id, base_date, base_hour, 'age', '40', age_40, age_total FROM t
  UNION ALL SELECT area_id, base_date, base_hour, 'age', '50', age_50, age_total FROM t
  UNION ALL SELECT area_id, base_date, base_hour, 'age', '60_plus', age_60_plus, age_total FROM t)
SELECT area_id, base_date, base_hour, dimension, group_name, count,
       CAST(count AS DOUBLE) / NULLIF(CAST(tot AS DOUBLE), 0) AS share FROM u
