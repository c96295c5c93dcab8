-- Population per zone and hour: even-odd rule over each ring's edges, by brute force.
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
, u AS (SELECT area_id, base_date, base_hour, geom.lng AS x, geom.lat AS y,
               COALESCE(population_total, max_population, 0) AS pop
        FROM conformed
        WHERE geom IS NOT NULL AND geom.lng IS NOT NULL AND geom.lat IS NOT NULL
          AND NOT isnan(geom.lng) AND NOT isnan(geom.lat)
          AND geom.lat BETWEEN -90 AND 90 AND geom.lng BETWEEN -180 AND 180)
, zr AS (SELECT zone_id, kind,
                CASE WHEN ring[len(ring)] = ring[1] THEN ring ELSE list_append(ring, ring[1]) END AS cr,
                len(list_distinct(ring)) AS nd
         FROM zones)
, edges AS (SELECT zone_id, kind, cr[i].lng AS ax, cr[i].lat AS ay, cr[i + 1].lng AS bx, cr[i + 1].lat AS by_
            FROM zr, range(1, len(zr.cr)) t(i) WHERE nd >= 3)
, pts AS (SELECT DISTINCT x, y FROM u)
, inside AS (
  SELECT pts.x, pts.y, e.zone_id, any_value(e.kind) AS kind
  FROM pts JOIN edges e ON TRUE
  GROUP BY pts.x, pts.y, e.zone_id
  HAVING sum(CASE WHEN (e.ay > pts.y) <> (e.by_ > pts.y)
                   AND pts.x < (e.bx - e.ax) * (pts.y - e.ay) / (e.by_ - e.ay) + e.ax THEN 1 ELSE 0 END) % 2 = 1)
SELECT i.zone_id, i.kind, u.base_date, u.base_hour, CAST(sum(u.pop) AS BIGINT) AS population,
       count(DISTINCT u.area_id) AS areas
FROM u JOIN inside i ON i.x = u.x AND i.y = u.y
GROUP BY i.zone_id, i.kind, u.base_date, u.base_hour
