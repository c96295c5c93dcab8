-- Main feed per area and hour, its gaps filled from other feeds scaled to its level.
WITH dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY area_id, source, base_date, base_hour
                                 ORDER BY loaded_at DESC, base_time DESC) AS rn
    FROM fact_population_hourly) WHERE rn = 1
)
, v AS (
  SELECT area_id, base_date, base_hour, source, coalesce(population_total, max_population) AS value,
         CASE source WHEN 'seoul_citydata_ppltn' THEN 1 WHEN 'telco_grid' THEN 2 WHEN 'sensor_counter' THEN 3 ELSE 4 END AS r
  FROM dedup WHERE coalesce(population_total, max_population) IS NOT NULL
), main AS (
  SELECT DISTINCT area_id, first_value(source) OVER (PARTITION BY area_id ORDER BY r, source) AS main FROM v
), factors AS (
  SELECT v.area_id, v.source, nullif(sum(m.value), 0) / nullif(sum(v.value), 0) AS factor
  FROM v JOIN main USING (area_id)
  JOIN v m ON m.area_id = v.area_id AND m.source = main.main AND m.base_date = v.base_date AND m.base_hour = v.base_hour
  WHERE v.source <> main.main GROUP BY ALL
  UNION ALL SELECT area_id, main, 1 FROM main
), ranked AS (
  SELECT v.*, factor, row_number() OVER (PARTITION BY v.area_id, base_date, base_hour ORDER BY r, v.source) AS rn
  FROM v JOIN factors f ON f.area_id = v.area_id AND f.source = v.source WHERE factor IS NOT NULL
)
SELECT area_id, base_date, base_hour, source, factor, value * factor AS population, source <> main AS filled
FROM ranked JOIN main USING (area_id) WHERE rn = 1
