-- Other places within 500 m of each place, in total and by type.
WITH {places}, latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY updated_at DESC) AS rn FROM p) WHERE rn = 1
    AND plng IS NOT NULL AND plat IS NOT NULL AND NOT isnan(plng) AND NOT isnan(plat)
    AND plat BETWEEN -90 AND 90 AND plng BETWEEN -180 AND 180
)
, tl AS (SELECT DISTINCT place_id, plat, plng, list_sort(list_distinct(COALESCE(types, []))) AS types FROM latest
         JOIN (SELECT place_id AS pid, updated_at AS u, types FROM dim_place) d ON d.pid = latest.place_id AND d.u = latest.updated_at)
, nb AS (SELECT a.place_id, b.place_id AS other, b.types
         FROM tl a JOIN tl b ON a.place_id <> b.place_id AND 2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin(radians(b.plat - a.plat) / 2), 2) + cos(radians(a.plat)) * cos(radians(b.plat)) * pow(sin(radians(b.plng - a.plng) / 2), 2)))) <= 500)
SELECT tl.place_id, '*' AS type, count(nb.other) AS pois FROM tl LEFT JOIN nb ON nb.place_id = tl.place_id GROUP BY tl.place_id
UNION ALL
SELECT place_id, t AS type, count(*) AS pois FROM (SELECT place_id, other, unnest(types) AS t FROM nb) GROUP BY ALL
