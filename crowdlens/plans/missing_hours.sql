-- Local hours without a row per area and source over the table's date range.
WITH s AS (SELECT DISTINCT area_id, source FROM fact_population_hourly),
r AS (SELECT min(base_date) AS lo, max(base_date) AS hi FROM fact_population_hourly),
e AS (SELECT s.area_id, s.source, d::DATE AS base_date, CAST(h AS BIGINT) AS base_hour
      FROM s, r, generate_series(r.lo, r.hi, INTERVAL 1 DAY) t(d), range(24) u(h))
SELECT * FROM e WHERE NOT EXISTS (
  SELECT 1 FROM fact_population_hourly f WHERE f.area_id = e.area_id AND f.source = e.source
    AND f.base_date = e.base_date AND f.base_hour = e.base_hour)
