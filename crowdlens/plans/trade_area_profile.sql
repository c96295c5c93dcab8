-- Footfall, spend, places and arrivals of every zone, by brute force over rings and points.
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
, latest AS (
  SELECT place_id, any_value(CASE WHEN geom IS NOT NULL THEN geom.lng ELSE lng END) AS lng,
         any_value(CASE WHEN geom IS NOT NULL THEN geom.lat ELSE lat END) AS lat,
         any_value(1 + greatest(coalesce(user_rating_count, 0), 0)) AS weight
  FROM (SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY updated_at DESC) AS rn FROM dim_place) WHERE rn = 1
  GROUP BY place_id
), p AS (
  SELECT * FROM latest WHERE lng BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AND NOT isnan(lng) AND NOT isnan(lat)
)
, rides AS (SELECT DISTINCT * FROM ridership)
, rp AS (SELECT lng, lat, alightings FROM rides
         WHERE alightings >= 0 AND lng BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AND NOT isnan(lng) AND NOT isnan(lat))
, pts AS (SELECT x, y FROM u UNION SELECT lng, lat FROM p UNION SELECT lng, lat FROM rp)
, inside AS (
  SELECT pts.x, pts.y, e.zone_id, any_value(e.kind) AS kind
  FROM pts JOIN edges e ON TRUE
  GROUP BY pts.x, pts.y, e.zone_id
  HAVING sum(CASE WHEN (e.ay > pts.y) <> (e.by_ > pts.y)
                   AND pts.x < (e.bx - e.ax) * (pts.y - e.ay) / (e.by_ - e.ay) + e.ax THEN 1 ELSE 0 END) % 2 = 1)
, zh AS (SELECT zone_id, base_date, base_hour, sum(pop) AS pop FROM u JOIN inside i ON i.x = u.x AND i.y = u.y GROUP BY ALL)
, zm AS (SELECT zone_id, avg(pop) AS avg_population FROM zh GROUP BY ALL)
, peak AS (SELECT zone_id, base_hour AS peak_hour, row_number() OVER (PARTITION BY zone_id ORDER BY avg(pop) DESC, base_hour) AS rn
           FROM zh GROUP BY zone_id, base_hour)
, paid AS (SELECT area_id, base_date, base_hour, sum(amount) AS amount FROM (SELECT DISTINCT * FROM card_spend) GROUP BY ALL)
, spent AS (SELECT zone_id, CAST(sum(amount) AS BIGINT) AS spend, sum(amount) / nullif(sum(pop), 0) AS spend_per_person
            FROM u JOIN paid USING (area_id, base_date, base_hour) JOIN inside i ON i.x = u.x AND i.y = u.y GROUP BY ALL)
, shops AS (SELECT zone_id, count(DISTINCT place_id) AS places FROM p JOIN inside i ON i.x = p.lng AND i.y = p.lat GROUP BY ALL)
, rode AS (SELECT zone_id, CAST(sum(alightings) AS BIGINT) AS alightings FROM rp JOIN inside i ON i.x = rp.lng AND i.y = rp.lat GROUP BY ALL)
SELECT z.zone_id, z.kind, z.zone_name, avg_population, peak_hour, spend, spend_per_person, coalesce(places, 0) AS places, alightings
FROM zones z LEFT JOIN zm USING (zone_id) LEFT JOIN (SELECT * FROM peak WHERE rn = 1) USING (zone_id)
LEFT JOIN spent USING (zone_id) LEFT JOIN shops USING (zone_id) LEFT JOIN rode USING (zone_id)
