-- Counts below 10 masked, with the female share of the masked counts.
WITH dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY area_id, source, base_date, base_hour
                                 ORDER BY loaded_at DESC, base_time DESC) AS rn
    FROM fact_population_hourly) WHERE rn = 1
)
, m AS (SELECT area_id, source, base_date, base_hour,
  CASE WHEN population_total >= 10 THEN population_total END AS population_total,
  CASE WHEN male_count >= 10 THEN male_count END AS male_count,
  CASE WHEN female_count >= 10 THEN female_count END AS female_count,
  CASE WHEN age_10 >= 10 THEN age_10 END AS age_10, CASE WHEN age_20 >= 10 THEN age_20 END AS age_20,
  CASE WHEN age_30 >= 10 THEN age_30 END AS age_30, CASE WHEN age_40 >= 10 THEN age_40 END AS age_40,
  CASE WHEN age_50 >= 10 THEN age_50 END AS age_50, CASE WHEN age_60_plus >= 10 THEN age_60_plus END AS age_60_plus,
  CAST((population_total < 10)::INT + (male_count < 10)::INT + (female_count < 10)::INT + (age_10 < 10)::INT
   + (age_20 < 10)::INT + (age_30 < 10)::INT + (age_40 < 10)::INT + (age_50 < 10)::INT + (age_60_plus < 10)::INT AS INTEGER) AS s0,
  [population_total, male_count, female_count, age_10, age_20, age_30, age_40, age_50, age_60_plus] AS raw
  FROM dedup)
SELECT area_id, source, base_date, base_hour, population_total, male_count, female_count, age_10, age_20, age_30,
       age_40, age_50, age_60_plus,
       CAST(female_count AS DOUBLE) / NULLIF(CAST(male_count + female_count AS DOUBLE), 0) AS female_share,
       CAST(len(list_filter(raw, lambda x: x IS NOT NULL AND x < 10)) AS INTEGER) AS suppressed
FROM m
