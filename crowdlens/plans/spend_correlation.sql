-- Correlation of hourly footfall and card spend per area and category.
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
, s AS (SELECT area_id, lower(trim(category)) AS category, base_date, base_hour, sum(amount) AS spend
        FROM (SELECT DISTINCT * FROM card_spend) WHERE category IS NOT NULL GROUP BY ALL)
, pairs AS (SELECT s.area_id, s.category, CAST(s.spend AS DOUBLE) AS y,
                   CAST(COALESCE(c.population_total, c.max_population, 0) AS DOUBLE) AS x
            FROM s JOIN conformed c ON c.area_id = s.area_id AND c.base_date = s.base_date AND c.base_hour = s.base_hour)
SELECT area_id, category, count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(y) > 0
            THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS correlation
FROM pairs GROUP BY ALL
